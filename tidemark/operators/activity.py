"""Aggregates over changes: activity per table, sessions, hot keys.

All are partial-plus-final aggregates: each map task combines its rows
before the shuffle, so a hot table or key costs one row per task, not one
row per change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Gap that ends an activity session, in milliseconds.
SESSION_GAP_MS = 300_000


def positions(copies: DataFrame, cols: list[str]) -> DataFrame:
    """One row per position with the given per-event columns (a hash aggregate, no sort)."""
    return copies.groupBy("seq", *cols).agg(F.min("landed_at").alias("first_landed_at"))


def capture_activity(pos: DataFrame, window: str | None = None) -> DataFrame:
    """Per (db, tbl) [and tumbling window]: counts by operation, last event time and position.

    ``pos`` holds one row per position (seq, db, tbl, op, ts_ms). NULL db or
    tbl values form their own group.
    """
    keys = ["db", "tbl"]
    if window:
        pos = pos.withColumn("window", F.window(F.timestamp_millis("ts_ms"), window))
        keys = keys + ["window"]
    return pos.groupBy(*keys).agg(
        F.count_if(F.col("op") == "c").alias("n_create"),
        F.count_if(F.col("op") == "u").alias("n_update"),
        F.count_if(F.col("op") == "d").alias("n_delete"),
        F.count_if(F.col("op") == "r").alias("n_snapshot"),
        F.count_if(~F.col("op").isin("c", "u", "d", "r")).alias("n_other"),
        F.max("ts_ms").alias("last_ts_ms"),
        F.max("seq").alias("last_seq"))


def activity_sessions(pos: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Runs of changes per (db, tbl) with no pause longer than ``gap_ms`` in commit time.

    Changes are first aggregated into slots of ``gap_ms``: inside one slot no
    two consecutive times can be more than ``gap_ms`` apart, so a slot never
    splits. Only the slot summaries (bounded by time span / gap per table, not
    by the number of changes) are ordered per table to find session breaks.
    """
    slots = (pos.where(F.col("db").isNotNull() & F.col("tbl").isNotNull() & F.col("ts_ms").isNotNull())
             .withColumn("_slot", F.floor(F.col("ts_ms") / gap_ms))
             .groupBy("db", "tbl", "_slot")
             .agg(F.min("ts_ms").alias("_lo"), F.max("ts_ms").alias("_hi"),
                  F.count_distinct("seq").alias("_n")))
    w = Window.partitionBy("db", "tbl").orderBy("_slot")
    breaks = slots.withColumn(
        "_new", F.coalesce((F.col("_lo") - F.lag("_hi").over(w)) > gap_ms, F.lit(True)).cast("int"))
    numbered = breaks.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("db", "tbl", "_session").agg(
        F.min("_lo").alias("session_start"), F.max("_hi").alias("session_end"),
        F.sum("_n").cast("bigint").alias("changes")).drop("_session")


def key_counts(pos: DataFrame) -> DataFrame:
    """Changes per row key (db, tbl, msg_key), NULL parts excluded."""
    full = pos.where(F.col("db").isNotNull() & F.col("tbl").isNotNull() & F.col("msg_key").isNotNull())
    return full.groupBy("db", "tbl", "msg_key").agg(F.count_distinct("seq").alias("changes"))


def top_keys(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with most changes, ranked; ties by db, tbl, msg_key (code point order).

    ``orderBy().limit()`` plans as a per-partition top-k merged at the end.
    """
    ordered = [F.col("changes").desc(), F.col("db").asc(), F.col("tbl").asc(), F.col("msg_key").asc()]
    top = counts.orderBy(*ordered).limit(k)
    w = Window.orderBy(*ordered)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "db", "tbl", "msg_key", "changes")
