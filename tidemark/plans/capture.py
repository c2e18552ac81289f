"""Capture jobs: select, route, label and log changes; incremental runs by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.labels import op_label
from tidemark.operators import routing as R
from tidemark.operators.records import changes as decode_changes
from tidemark.operators.routing import MAX_SUBSCRIPTIONS
from tidemark.operators.skew import join_small
from tidemark.plans.common import CHANGES_SQL, all_changes, change_copies, feed, specs
from tidemark.plans.feed_health import quarantine, write_quarantine
from tidemark.session import fresh_dir
from tidemark.sources.change_log import (change_log_rows, read_change_log, write_audit_lines,
                                         write_change_log)
from tidemark.sources.feed import read_table

#: Include lists of the pattern-mode capture filter.
REGEX_DATABASES = ["SHOP", "erp"]
REGEX_TABLES = [r"shop\.ord.*", r"erp\.stock"]


def filter_captured_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes whose db and db.tbl match anchored, case-insensitive include patterns."""
    kept = R.filter_captured(all_changes(spark, tables_dir), REGEX_DATABASES, REGEX_TABLES, regex=True)
    return kept.select("seq", "db", "tbl", "op")


def subscription_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change routed to every running subscription on its table."""
    subs = read_table(spark, tables_dir, "capture_subscriptions")
    routed = R.route_changes(all_changes(spark, tables_dir), subs)
    return routed.select("seq", "subscription_id", "db", "tbl", "op", "stream_id", "topic_prefix")


def latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest position per table merged with saved positions, never moving backwards."""
    saved = read_table(spark, tables_dir, "saved_positions").select("db", "tbl", "seq")
    pos = change_copies(spark, tables_dir).select("db", "tbl", "seq")
    return R.latest_positions(pos, saved)


def incremental_run(changes: DataFrame, saved_positions: DataFrame) -> DataFrame:
    """Changes past each table's saved position, with the table's advanced position ``new_seq``.

    Positions have one row for each table and are sent to every task, since a
    shuffle by table would leave each table's changes to one task.
    """
    todo = R.changes_since(changes, saved_positions)
    per_table = (todo.groupBy("db", "tbl").agg(F.max("seq").alias("_hi"), F.max("saved_seq").alias("_saved"))
                 .select(F.col("db").alias("_db"), F.col("tbl").alias("_tbl"),
                         F.greatest("_hi", "_saved").alias("new_seq")))
    on = F.col("db").eqNullSafe(F.col("_db")) & F.col("tbl").eqNullSafe(F.col("_tbl"))
    return todo.join(F.broadcast(per_table), on, "left").drop("_db", "_tbl")


def incremental_capture_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental batch run: append changes past the saved positions and save the new ones.

    Writes the appended log and the advanced positions (merged with the old
    ones, so they never move backwards) under a fresh run folder.
    """
    saved = read_table(spark, tables_dir, "saved_positions")
    run = incremental_run(all_changes(spark, tables_dir), saved)
    out = fresh_dir(spark, "incremental")
    write_change_log(change_log_rows(run), f"{out}/change_log", mode="append")
    new_positions = R.latest_positions(run.select("db", "tbl", "seq"), saved.select("db", "tbl", "seq"))
    new_positions.write.mode("overwrite").parquet(f"{out}/positions")
    log = read_change_log(spark, f"{out}/change_log")
    return log.join(run.select("seq", "new_seq"), "seq").select("db", "tbl", "seq", "op", "new_seq")


def position_skip_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes a daily position-based schedule would never deliver, and what blocked them.

    A run on day D delivers the day's changes above the table's saved
    position and saves the highest delivered one, so the position saved
    before D is the highest position landed on any earlier day. That prefix
    maximum over a (table, day) summary replaces the day-by-day loop.
    """
    copies = change_copies(spark, tables_dir)
    pos = copies.groupBy("seq", "db", "tbl").agg(F.to_date(F.min("landed_at")).alias("landed_day"))
    daily = pos.groupBy("db", "tbl", "landed_day").agg(F.max("seq").alias("_day_max"))
    w = Window.partitionBy("db", "tbl").orderBy("landed_day").rowsBetween(Window.unboundedPreceding, -1)
    saved = daily.select(F.col("db").alias("_db"), F.col("tbl").alias("_tbl"),
                         F.col("landed_day").alias("_day"), F.max("_day_max").over(w).alias("blocking_seq"))
    on = (F.col("db").eqNullSafe(F.col("_db")) & F.col("tbl").eqNullSafe(F.col("_tbl"))
          & (F.col("landed_day") == F.col("_day")))
    joined = pos.join(saved, on, "inner")
    return joined.where(F.col("seq") <= F.col("blocking_seq")).select(
        "seq", "db", "tbl", "landed_day", "blocking_seq")


def console_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readable audit line per valid change, with English and bilingual labels.

    Writes the lines as text under a fresh folder and returns their fields.
    """
    ch = all_changes(spark, tables_dir)
    write_audit_lines(ch, f"{fresh_dir(spark, 'audit')}/lines")
    return ch.select("seq", "ts_ms", "db", "tbl", "op",
                     op_label(F.col("op")).alias("label_en"),
                     op_label(F.col("op"), bilingual=True).alias("label_zh"),
                     F.col("before").isNotNull().alias("has_before"),
                     F.col("after").isNotNull().alias("has_after"))


def capture(raw: DataFrame, subscriptions: DataFrame, table_specs, out_dir: str) -> str:
    """Batch capture: quarantine bad records, keep subscribed changes, write the labelled log.

    Returns the log folder. Running it again on the same input rewrites the
    same partitions with the same rows.
    """
    write_quarantine(quarantine(raw, table_specs), f"{out_dir}/quarantine")
    subs = R.running_subscriptions(subscriptions).select("db", "tbl").distinct()
    kept = join_small(decode_changes(raw), subs, ["db", "tbl"], "left_semi", max_rows=MAX_SUBSCRIPTIONS)
    log_path = f"{out_dir}/change_log"
    write_change_log(change_log_rows(kept), log_path)
    return log_path


def capture_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch capture of the whole feed into a partitioned change log (returned as written)."""
    out = fresh_dir(spark, "capture")
    log_path = capture(feed(spark, tables_dir), read_table(spark, tables_dir, "capture_subscriptions"),
                       specs(spark, tables_dir), out)
    return read_change_log(spark, log_path).select(
        "db", "tbl", "seq", "op", "op_label", "ts_ms", "event_date", "before_json", "after_json")


#: Reference SQL: pattern-mode capture filter.
FILTER_CAPTURED_REGEX_SQL = CHANGES_SQL + """
SELECT seq, db, tbl, op FROM pos
WHERE regexp_full_match(db, '(?i)(SHOP|erp)') AND regexp_full_match(db || '.' || tbl, '(?i)(shop\\.ord.*|erp\\.stock)')
"""

#: Reference SQL: fan-out to running subscriptions.
SUBSCRIPTION_FANOUT_SQL = CHANGES_SQL + """
SELECT p.seq, s.id AS subscription_id, p.db, p.tbl, p.op,
       'mysql_cdc_connector_' || s.name || '.' || s.db || '.' || s.tbl AS stream_id,
       'mysql_cdc_' || s.name || '.' || s.db || '.' || s.tbl AS topic_prefix
FROM pos p JOIN capture_subscriptions s ON p.db = s.db AND p.tbl = s.tbl
WHERE s.running_status = 'RUNNING' AND s.deleted_at IS NULL
"""

#: Reference SQL: positions merged with saved ones.
LATEST_POSITIONS_SQL = CHANGES_SQL + """
SELECT db, tbl, max(seq) AS seq FROM (
  SELECT db, tbl, seq FROM pos WHERE db IS NOT NULL AND tbl IS NOT NULL
  UNION ALL SELECT db, tbl, seq FROM saved_positions) GROUP BY db, tbl
"""

#: Reference SQL: incremental run past saved positions.
INCREMENTAL_CAPTURE_RUN_SQL = CHANGES_SQL + """
, sv AS (SELECT db, tbl, max(seq) AS saved FROM saved_positions WHERE seq IS NOT NULL GROUP BY db, tbl),
r AS (SELECT p.db, p.tbl, p.seq, p.op, sv.saved FROM pos p
      LEFT JOIN sv ON p.db IS NOT DISTINCT FROM sv.db AND p.tbl IS NOT DISTINCT FROM sv.tbl
      WHERE sv.saved IS NULL OR p.seq > sv.saved)
SELECT db, tbl, seq, op,
       greatest(max(seq) OVER (PARTITION BY db, tbl), coalesce(saved, max(seq) OVER (PARTITION BY db, tbl))) AS new_seq
FROM r
"""

#: Reference SQL: the day-by-day position schedule, replayed literally.
POSITION_SKIP_AUDIT_SQL = CHANGES_SQL + """
, f AS (SELECT seq, any_value(db) AS db, any_value(tbl) AS tbl, CAST(min(landed_at) AS DATE) AS landed_day
        FROM chg GROUP BY seq),
d AS (SELECT db, tbl, landed_day, max(seq) AS mx FROM f GROUP BY ALL),
b AS (SELECT db, tbl, landed_day,
             max(mx) OVER (PARTITION BY db, tbl ORDER BY landed_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS blocking_seq
      FROM d)
SELECT f.seq, f.db, f.tbl, f.landed_day, b.blocking_seq FROM f JOIN b
  ON f.db IS NOT DISTINCT FROM b.db AND f.tbl IS NOT DISTINCT FROM b.tbl AND f.landed_day = b.landed_day
WHERE f.seq <= b.blocking_seq
"""
