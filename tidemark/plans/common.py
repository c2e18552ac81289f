"""Inputs shared by the jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.images import TableSpec, load_specs
from tidemark.operators.records import changes, decode_envelope
from tidemark.sources.feed import read_feed, read_table, table_path


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, table_path(tables_dir, "change_feed"))


def both_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records of the feed and of the day that follows it."""
    return feed(spark, tables_dir).unionByName(read_feed(spark, table_path(tables_dir, "next_day_feed")))


def landed_days(records: DataFrame) -> Iterator[tuple[dt.date, DataFrame]]:
    """The records of each UTC day on which any landed, in order; a run over one day reads no other."""
    for (day,) in sorted(records.select(F.to_date("landed_at")).distinct().collect()):
        begin = F.lit(day).cast("timestamp")
        yield day, records.where((F.col("landed_at") >= begin) & (F.col("landed_at") < begin + F.expr("interval 1 day")))


def all_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded changes, one row per position."""
    return changes(feed(spark, tables_dir))


def change_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded changes, one row per landed copy (for operators that tolerate copies)."""
    return decode_envelope(feed(spark, tables_dir))


def table_changes(df: DataFrame, db: str, tbl: str) -> DataFrame:
    return df.where((F.col("db") == db) & (F.col("tbl") == tbl))


def specs(spark: SparkSession, tables_dir: str) -> dict[tuple[str, str], TableSpec]:
    return load_specs(read_table(spark, tables_dir, "image_columns"))


def spec(spark: SparkSession, tables_dir: str, db: str, tbl: str) -> TableSpec:
    found = specs(spark, tables_dir).get((db, tbl))
    if found is None:
        raise KeyError(f"{db}.{tbl} has no declared image schema")
    return found


def snapshot_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export's start position as a one-row DataFrame (snap_seq)."""
    snap = read_table(spark, tables_dir, "order_snapshot")
    return snap.agg(F.max("snap_seq").alias("snap_seq"))


def snap_seq(spark: SparkSession, tables_dir: str) -> int:
    """The export's start position, a single parameter read from the snapshot table."""
    row = snapshot_position(spark, tables_dir).first()
    if row["snap_seq"] is None:
        raise ValueError("order_snapshot is empty, so it has no start position")
    return row["snap_seq"]


#: Reference SQL (DuckDB) for the decoded change frame, used by tests of the
#: jobs: ``rec`` parses each landed record, ``env`` unwraps a payload object,
#: ``chg`` keeps changes (one row per landed copy) and ``pos`` keeps one row
#: per position, the earliest-landed copy.
CHANGES_SQL = """
WITH rec AS (
  SELECT *, TRY_CAST(msg_value AS JSON) AS v FROM change_feed
), env AS (
  SELECT *, CASE WHEN json_type(v) = 'OBJECT' AND json_type(v, '$.payload') = 'OBJECT'
                 THEN json_extract(v, '$.payload') ELSE v END AS e
  FROM rec
), chg AS (
  SELECT topic, kafka_partition, log_offset, msg_key, landed_at,
         CAST(json_extract(e, '$.source.seq') AS BIGINT) AS seq,
         json_extract_string(e, '$.source.db') AS db,
         json_extract_string(e, '$.source.table') AS tbl,
         json_extract_string(e, '$.op') AS op,
         CASE WHEN json_type(e, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(e, '$.source.ts_ms') AS BIGINT) END AS ts_ms,
         CASE WHEN json_type(e, '$.before') <> 'NULL' THEN json_extract(e, '$.before') END AS before,
         CASE WHEN json_type(e, '$.after') <> 'NULL' THEN json_extract(e, '$.after') END AS after
  FROM env
  WHERE json_type(v) = 'OBJECT'
    AND coalesce(json_type(e, '$.op'), 'NULL') <> 'NULL'
    AND coalesce(json_type(e, '$.source'), 'NULL') <> 'NULL'
    AND json_type(e, '$.source.seq') IN ('BIGINT', 'UBIGINT')
), pos AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY landed_at, topic, kafka_partition, log_offset) AS rn
    FROM chg) WHERE rn = 1
)
"""

#: The same over the feed and the day that follows it.
BOTH_FEEDS_CHANGES_SQL = CHANGES_SQL.replace(
    "FROM change_feed", "FROM (SELECT * FROM change_feed UNION ALL SELECT * FROM next_day_feed)")
