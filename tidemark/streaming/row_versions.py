"""Version histories of captured tables, kept current by daily runs.

The stored rows are the events of each row key in position order: what opened
a version, or ended one, and where the next event is. A run adds the events of
its day to those keys, wherever they belong, and works out the ends of their
versions again. Keys without a new event keep their versions as they are, and key
buckets without any are neither read nor written (see ``replicate``, whose
buckets, versions and truncate markers are used here too).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.skew import DEFAULT_HOT_ROWS, next_in_key
from tidemark.session import fresh_dir
from tidemark.streaming.replicate import (DEFAULT_BUCKETS, ENTRY_COLUMNS, batch_entries, commit_version, read_buckets,
                                          version, version_name, write_buckets)

#: An event, the day it first landed, and the next event that ends what it opened.
EVENTS = ("db string, tbl string, row_key string, seq long, op string, row_json string, bucket int, landed date, "
          "valid_to long, ended date")
KEY = ["bucket", "db", "tbl", "row_key"]
TABLE = ["bucket", "db", "tbl"]


def with_ends(events: DataFrame, truncates: DataFrame, hot_rows: int) -> DataFrame:
    """Set valid_to and ended: the next event of the key, or an earlier truncate of its table.

    Truncates, one row for each bucket of a table, are sent to every task, so events are shuffled by key only.
    """
    nexted = next_in_key(events.drop("valid_to", "ended"), KEY, "seq", "next", hot_rows, also="landed")
    cuts = truncates.groupBy(*TABLE).agg(F.collect_set(F.struct("seq", "landed")).alias("cuts"))
    cut = F.array_min(F.filter("cuts", lambda c: c["seq"] > F.col("seq")))
    return (nexted.join(F.broadcast(cuts), TABLE, "left").withColumn("end", F.least("next", cut))
            .select(*ENTRY_COLUMNS, "landed", F.col("end.seq").alias("valid_to"), F.col("end.landed").alias("ended")))


def merge_day(records: DataFrame, number: int, day: dt.date, table_specs, root: str, buckets: int = DEFAULT_BUCKETS,
              hot_rows: int = DEFAULT_HOT_ROWS) -> None:
    """Fit the changes that landed on ``day`` into the history under ``root``.

    Runs are numbered in the order of their days. A run that was completed before
    changes nothing.
    """
    spark = records.sparkSession
    last, folders = version(spark, root)
    if last >= number:
        return
    landing = fresh_dir(spark, "day-events")
    found = batch_entries(records, table_specs, buckets).dropDuplicates([*KEY, "seq"])
    found.withColumn("landed", F.lit(day).cast("date")).write.parquet(landing)
    empty = [F.lit(None).cast("long").alias("valid_to"), F.lit(None).cast("date").alias("ended")]
    new = spark.read.schema(", ".join(EVENTS.split(", ")[:8])).parquet(landing).select("*", *empty)
    touched = {row["bucket"] for row in new.select("bucket").distinct().collect()}  # at most all buckets
    name = version_name(number)
    if touched:
        stored = read_buckets(spark, root, {b: f for b, f in folders.items() if b in touched}, EVENTS)
        # A copy that lands again on a later day adds nothing.
        new = _unseen(new, stored)
        truncates = stored.where("row_key is null").unionByName(new.where("row_key is null"))
        keys = new.where("row_key is not null").select(*KEY).distinct().withColumn("has_new", F.lit(True))
        emptied = new.where("row_key is null").select(*TABLE).distinct().withColumn("was_emptied", F.lit(True))
        marked = stored.where("row_key is not null").join(keys, KEY, "left").join(F.broadcast(emptied), TABLE, "left")
        again = F.coalesce("has_new", "was_emptied", F.lit(False))
        changed = marked.where(again).select(*stored.columns).unionByName(new.where("row_key is not null"))
        write_buckets(marked.where(~again).select(*stored.columns).unionByName(truncates)
                      .unionByName(with_ends(changed, truncates, hot_rows)), root, name)
    commit_version(spark, root, name, folders | dict.fromkeys(touched, name))


def _unseen(new: DataFrame, stored: DataFrame) -> DataFrame:
    """The new events that are not stored; truncates have no row key."""
    seen = stored.select(*[F.col(c).alias(f"{c}_") for c in [*KEY, "seq"]])
    same = F.lit(True)
    for column in [*KEY, "seq"]:
        same = same & F.col(column).eqNullSafe(F.col(f"{column}_"))
    return new.join(seen, same, "left_anti")


def row_versions(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """All versions after the newest run, or after run ``upto``: db, tbl, row_key, valid_from, valid_to, row_json, run_day."""
    events = read_buckets(spark, root, version(spark, root, upto)[1], EVENTS)
    return events.where(F.col("row_key").isNotNull() & F.col("op").isin("r", "c", "u")).select(
        "db", "tbl", "row_key", F.col("seq").alias("valid_from"), "valid_to", "row_json",
        F.greatest("landed", "ended").alias("run_day"))
