"""Seeding a replica from a live table chunk by chunk, while its changes keep arriving.

The table is exported in chunks of its keys, each at a position of its own, the
chunk's mark. Neither the source nor the stream waits: changes are merged before,
between and after the exports. An export replaces all that the replica knew of
its chunk up to the mark, and from then on only changes above the mark count,
so a change that the export already has cannot undo a later one.

A chunk of the export is also the part of the replica that is rewritten at once.
Each step commits a version: the folder of every chunk and the marks of those
that were exported. After a stop, merged batches and finished chunks are not
done again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.records import decode_envelope, may_name
from tidemark.operators.state import keyed_entries, latest_per_key
from tidemark.session import fresh_dir
from tidemark.streaming.files import child_dirs, exists
from tidemark.streaming.replicate import ENTRY_COLUMNS, merge_entries, read_buckets, version_name, write_buckets

#: Operation of rows that came with an export.
EXPORTED = "export"


@dataclass(frozen=True)
class ChunkedTable:
    """A table and how it is exported.

    ``chunk_of`` gives the chunk of a row key, 0 to ``chunks`` - 1. ``export``
    takes a chunk and returns its mark and its rows (row_key, row_json) as they
    are at that position.
    """

    db: str
    tbl: str
    keys: list[str]
    chunks: int
    chunk_of: Callable[[Column], Column]
    export: Callable[[int], tuple[int, DataFrame]]


@dataclass(frozen=True)
class Progress:
    """The last merged batch, the folder of each stored chunk and the mark of each exported one."""

    batch: int
    folders: dict[int, str]
    marks: dict[int, int]


def progress(spark: SparkSession, root: str) -> Progress:
    """What the newest committed version holds."""
    for name in reversed(child_dirs(spark, f"{root}/versions")):
        if exists(spark, f"{root}/versions/{name}/_SUCCESS"):
            rows = spark.read.schema("chunk int, folder string, mark long").parquet(f"{root}/versions/{name}").collect()
            return Progress(int(name.split("-")[1]) - 1, {r["chunk"]: r["folder"] for r in rows if r["folder"]},
                            {r["chunk"]: r["mark"] for r in rows if r["mark"] is not None})
    return Progress(-1, {}, {})


def _commit(spark: SparkSession, root: str, done: Progress) -> None:
    step = len(child_dirs(spark, f"{root}/versions"))
    stem, unique = version_name(step).split("-")
    rows = [(chunk, done.folders.get(chunk), done.marks.get(chunk)) for chunk in sorted(done.folders.keys() | done.marks.keys())]
    (spark.createDataFrame(rows, "chunk int, folder string, mark long").coalesce(1)
     .write.parquet(f"{root}/versions/{stem}-{done.batch + 1:012d}-{unique}"))


def _rewrite(spark: SparkSession, root: str, done: Progress, touched: set[int], entries: DataFrame) -> dict[int, str]:
    """Merge entries into the touched chunks and return the folders of all chunks."""
    stored = read_buckets(spark, root, {c: f for c, f in done.folders.items() if c in touched}).select(*ENTRY_COLUMNS)
    marks = spark.createDataFrame(sorted(done.marks.items()), "bucket int, mark long")  # at most one row for each chunk
    counts = stored.unionByName(entries).join(F.broadcast(marks), "bucket", "left").where(
        (F.col("op") == EXPORTED) | F.col("mark").isNull() | (F.col("seq") > F.col("mark")))
    name = version_name(done.batch + 1)
    write_buckets(merge_entries(counts.drop("mark")), root, name)
    written = {int(part.split("=")[1]) for part in child_dirs(spark, f"{root}/buckets/{name}") if part.startswith("part=")}
    return {c: f for c, f in done.folders.items() if c not in touched} | dict.fromkeys(written, name)


def merge_changes(batch: DataFrame, batch_id: int, table: ChunkedTable, root: str) -> None:
    """Merge landed records into the replica; a batch that was merged before is skipped."""
    spark = batch.sparkSession
    done = progress(spark, root)
    if done.batch >= batch_id:
        return
    own = decode_envelope(may_name(batch, table.tbl)).where((F.col("db") == table.db) & (F.col("tbl") == table.tbl))
    keyed = keyed_entries(own, table.keys, with_truncates=True)
    is_truncate = F.col("op") == "t"
    places = F.when(is_truncate, F.sequence(F.lit(0), F.lit(table.chunks - 1))).otherwise(F.array(table.chunk_of(F.col("row_key"))))
    placed = keyed.select("db", "tbl", F.when(~is_truncate, F.col("row_key")).alias("row_key"), "seq", "op",
                          F.to_json("image").alias("row_json"), F.explode(places.cast("array<int>")).alias("bucket"))
    latest = latest_per_key(placed, ["bucket", "db", "tbl", "row_key"])
    landed = fresh_dir(spark, "entries")
    latest.write.parquet(landed)
    entries = spark.read.schema(latest.schema).parquet(landed)
    touched = {row["bucket"] for row in entries.select("bucket").distinct().collect()}  # at most all chunks
    folders = _rewrite(spark, root, done, touched, entries) if touched else done.folders
    _commit(spark, root, Progress(batch_id, folders, done.marks))


def seed_next_chunk(spark: SparkSession, table: ChunkedTable, root: str) -> bool:
    """Export the first chunk that has not been exported yet; false if there is none."""
    done = progress(spark, root)
    chunk = next((c for c in range(table.chunks) if c not in done.marks), None)
    if chunk is None:
        return False
    mark, rows = table.export(chunk)
    exported = rows.select(F.lit(table.db).alias("db"), F.lit(table.tbl).alias("tbl"), "row_key", F.lit(mark).cast("long").alias("seq"),
                           F.lit(EXPORTED).alias("op"), "row_json", F.lit(chunk).alias("bucket"))
    marked = Progress(done.batch, done.folders, done.marks | {chunk: mark})
    _commit(spark, root, Progress(done.batch, _rewrite(spark, root, marked, {chunk}, exported), marked.marks))
    return True


def seeded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Live rows of the chunks exported so far: row_key, seq (the change that set the row, or the mark) and row_json."""
    done = progress(spark, root)
    stored = read_buckets(spark, root, {c: f for c, f in done.folders.items() if c in done.marks})
    return stored.where(F.col("row_key").isNotNull() & (F.col("op") != "d")).select("row_key", "seq", "row_json")


def replicate_while_seeding(raw_stream: DataFrame, table: ChunkedTable, root: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keep the replica under ``root`` current and export one more chunk after each micro-batch.

    Chunks that are left when the stream has nothing more to read can be
    exported with :func:`seed_next_chunk` once it has stopped.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_changes(batch, batch_id, table, root)
        seed_next_chunk(batch.sparkSession, table, root)

    writer = raw_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
