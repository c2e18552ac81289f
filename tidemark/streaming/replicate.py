"""Keeping replicas of captured tables current, from a stream or in batch runs.

The rows of every table are spread over a fixed number of key buckets. A batch
merges its changes into the buckets that hold one of its keys, writes those to
a new folder and then commits a version: a small table that says in which
folder each bucket is. Other buckets are neither read nor written. A batch that
was already committed is skipped, so replaying it changes nothing, and what an
interrupted batch left behind belongs to no version.

Deletes stay as markers with their position, so that a late, older change
cannot revive a row. A truncate leaves a marker in every bucket of its table
for the same reason.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.records import decode_envelope
from tidemark.operators.state import keyed_entries, latest_per_key
from tidemark.plans.decoding import key_by_table
from tidemark.session import fresh_dir
from tidemark.streaming.files import child_dirs, exists

REPLICA_SCHEMA = ("db string, tbl string, row_key string, seq bigint, op string, row_json string, "
                  "bucket int, bucket_batch bigint")
ENTRY_COLUMNS = ["db", "tbl", "row_key", "seq", "op", "row_json", "bucket"]
#: Buckets of each table. Choose it once for a replica, so that a bucket of the
#: largest table is a few hundred MB; at most 32,767.
DEFAULT_BUCKETS = 16
#: Tables get bucket numbers of their own, by a hash with so many values.
_TABLE_NUMBERS = 1 << 16


def version(spark: SparkSession, root: str, upto: int | None = None) -> tuple[int, dict[int, str]]:
    """The newest committed batch (at most ``upto``), or -1, and the folder of each bucket."""
    for name in reversed(child_dirs(spark, f"{root}/versions")):
        number = int(name.split("-")[0])
        if (upto is None or number <= upto) and exists(spark, f"{root}/versions/{name}/_SUCCESS"):
            rows = spark.read.schema("bucket int, folder string").parquet(f"{root}/versions/{name}").collect()
            return number, {row["bucket"]: row["folder"] for row in rows}
    return -1, {}


def read_buckets(spark: SparkSession, root: str, folders: dict[int, str], schema: str = REPLICA_SCHEMA) -> DataFrame:
    """The stored entries, markers included, of the buckets in ``folders``."""
    if not folders:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/buckets/{folder}/part={bucket}" for bucket, folder in sorted(folders.items())]
    return spark.read.schema(schema).parquet(*paths)


def write_buckets(rows: DataFrame, root: str, name: str) -> None:
    """Write rows to the folder ``name``, by their column ``bucket``."""
    (rows.withColumn("part", F.col("bucket")).hint("rebalance", "part")
     .write.partitionBy("part").parquet(f"{root}/buckets/{name}"))


def commit_version(spark: SparkSession, root: str, name: str, folders: dict[int, str]) -> None:
    """Make ``folders`` the places of all buckets; ``name`` begins with the number of the batch."""
    (spark.createDataFrame(sorted(folders.items()), "bucket int, folder string").coalesce(1)
     .write.parquet(f"{root}/versions/{name}"))


def version_name(number: int) -> str:
    return f"{number:012d}-{uuid.uuid4().hex[:12]}"


def batch_entries(batch: DataFrame, table_specs, buckets: int) -> DataFrame:
    """Replica entries of one batch: keyed rows, implied deletes, and truncate markers (row_key NULL)."""
    declared = F.lit(False)
    for db, tbl in table_specs:
        declared = declared | ((F.col("db") == db) & (F.col("tbl") == tbl))
    keyed = keyed_entries(decode_envelope(batch).where(declared), lambda image: key_by_table(table_specs, image),
                          with_truncates=True)
    first = (F.pmod(F.xxhash64("db", "tbl"), F.lit(_TABLE_NUMBERS)) * buckets).cast("int")
    own = F.pmod(F.xxhash64("row_key"), F.lit(buckets)).cast("int")
    places = F.when(F.col("op") == "t", F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(own))
    return (keyed.withColumn("row_key", F.when(F.col("op") != "t", F.col("row_key")))
            .select("db", "tbl", "row_key", "seq", "op", F.to_json("image").alias("row_json"),
                    first.alias("first"), F.explode(places).alias("place"))
            .withColumn("bucket", F.col("first") + F.col("place")).select(*ENTRY_COLUMNS))


def merge_entries(entries: DataFrame) -> DataFrame:
    """Highest position per row key; rows below their table's last truncate are dropped.

    Truncates, at most one row for each bucket of a table, are sent to every task, so rows are shuffled by key only.
    """
    table = ["bucket", "db", "tbl"]
    truncates = entries.where(F.col("row_key").isNull()).groupBy(*table).agg(F.max("seq").alias("truncated"))
    stays = F.col("row_key").isNull() | F.col("truncated").isNull() | (F.col("seq") > F.col("truncated"))
    top = latest_per_key(entries, [*table, "row_key"])
    return top.join(F.broadcast(truncates), table, "left").where(stays).select(*ENTRY_COLUMNS)


def merge_batch(batch: DataFrame, batch_id: int, table_specs, root: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge landed records into the replicas under ``root``; batches come in the order of their numbers."""
    spark = batch.sparkSession
    last, folders = version(spark, root)
    if last >= batch_id:
        return
    landed = fresh_dir(spark, "entries")
    latest = latest_per_key(batch_entries(batch, table_specs, buckets), ["bucket", "db", "tbl", "row_key"])
    latest.write.parquet(landed)
    entries = spark.read.schema(latest.schema).parquet(landed)
    touched = {row["bucket"] for row in entries.select("bucket").distinct().collect()}  # at most all buckets
    name = version_name(batch_id)
    if touched:
        stored = read_buckets(spark, root, {b: f for b, f in folders.items() if b in touched})
        merged = merge_entries(stored.select(*ENTRY_COLUMNS).unionByName(entries))
        write_buckets(merged.withColumn("bucket_batch", F.lit(batch_id).cast("long")), root, name)
    commit_version(spark, root, name, folders | dict.fromkeys(touched, name))


def changed_rows(spark: SparkSession, root: str, earlier: int, later: int) -> DataFrame:
    """Live rows of one version that the other has not, or not from the same change; in both directions.

    Only buckets that were rewritten in between are read.
    """
    old, new = version(spark, root, earlier)[1], version(spark, root, later)[1]
    rewritten = {bucket for bucket, folder in new.items() if old.get(bucket) != folder}
    before, after = (_live(read_buckets(spark, root, {b: f for b, f in folders.items() if b in rewritten}))
                     for folders in (old, new))
    same = ["db", "tbl", "row_key", "seq"]
    return (before.join(after.select(*same), same, "left_anti")
            .unionByName(after.join(before.select(*same), same, "left_anti")))


def _live(stored: DataFrame) -> DataFrame:
    return stored.where(F.col("row_key").isNotNull() & (F.col("op") != "d")).drop("op")


def live_rows(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """Live rows after the newest batch, or after batch ``upto``: no delete or truncate markers."""
    return _live(read_buckets(spark, root, version(spark, root, upto)[1]))


def replicate(raw_stream: DataFrame, table_specs, root: str, checkpoint: str, trigger: dict | None = None,
              name: str = "replicate", buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Start keeping the replicas under ``root`` current; resumes from ``checkpoint``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, table_specs, root, buckets)

    writer = (raw_stream.writeStream.queryName(name).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
