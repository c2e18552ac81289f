"""Monitoring jobs: activity per table, sessions, lag, hot keys, subscription health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import activity as A
from tidemark.operators.routing import MAX_SUBSCRIPTIONS
from tidemark.operators.skew import join_small
from tidemark.plans.common import CHANGES_SQL, change_copies
from tidemark.sources.feed import read_table

#: Distinct-count sketches hold up to 2**14 entries, a relative deviation of 0.8%.
SKETCH_LOG_ENTRIES = 14
#: Share of all changes that makes a key a heavy hitter.
HEAVY_SHARE = 0.01


def _positions(spark, tables_dir, cols):
    return A.positions(change_copies(spark, tables_dir), cols)


def capture_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per captured table: changes by operation, last event time and last position."""
    return A.capture_activity(_positions(spark, tables_dir, ["db", "tbl", "op", "ts_ms"]))


def capture_activity_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly change and delete counts per table on event time (UTC hours), nothing dropped as late."""
    pos = _positions(spark, tables_dir, ["db", "tbl", "op", "ts_ms"])
    pos = pos.where(F.col("db").isNotNull() & F.col("tbl").isNotNull() & F.col("ts_ms").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.col("ts_ms") / 3_600_000) * 3600)
    return pos.groupBy("db", "tbl", hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(F.col("op") == "d").alias("deletes"))


def change_counts_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change counts at every level: (db, tbl, op), (db, tbl), (db) and the total."""
    pos = _positions(spark, tables_dir, ["db", "tbl", "op"])
    rolled = pos.rollup("db", "tbl", "op").agg(F.count(F.lit(1)).alias("changes"),
                                                F.grouping_id().alias("_gid"))
    level = (3 - F.bit_count("_gid")).cast("int")
    return rolled.select(level.alias("level"), "db", "tbl", "op", "changes")


def activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of change activity per table: no pause longer than five minutes."""
    return A.activity_sessions(_positions(spark, tables_dir, ["db", "tbl", "ts_ms"]))


def hot_keys_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten row keys with the most changes."""
    return A.top_keys(A.key_counts(_positions(spark, tables_dir, ["db", "tbl", "msg_key"])), 10)


def heavy_hitter_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys holding at least one percent of all changes, with their counts.

    Counts come from a partial-aggregated count per key (bounded memory per
    task, spilling if needed), so they are exact, which meets any accuracy
    bound; the total is a scalar subquery over the same counts.
    """
    counts = A.key_counts(_positions(spark, tables_dir, ["db", "tbl", "msg_key"]))
    total = counts.select(F.sum("changes")).scalar()
    return counts.where(F.col("changes") >= F.lit(HEAVY_SHARE) * total).select(
        "db", "tbl", "msg_key", F.col("changes").alias("est_changes"))


def distinct_keys_daily_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct row keys touched per table and UTC day.

    One theta sketch per group, built in a single pass; it is exact while a
    group has fewer keys than the sketch has entries. Redelivered copies carry
    the same key, so they need no removal.
    """
    changes = change_copies(spark, tables_dir).where(
        F.col("db").isNotNull() & F.col("tbl").isNotNull() & F.col("msg_key").isNotNull() & F.col("ts_ms").isNotNull())
    sketch = F.theta_sketch_agg("msg_key", SKETCH_LOG_ENTRIES)
    return (changes.groupBy("db", "tbl", F.to_date(F.timestamp_millis("ts_ms")).alias("day"))
            .agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("keys_est")))


def subscription_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per live subscription: what the feed shows for its table and whether it fits its status."""
    subs = read_table(spark, tables_dir, "capture_subscriptions").where(F.col("deleted_at").isNull())
    pos = _positions(spark, tables_dir, ["db", "tbl", "ts_ms"])
    per_table = pos.groupBy("db", "tbl").agg(F.count(F.lit(1)).alias("changes"),
                                             F.max("ts_ms").alias("last_ts_ms"))
    joined = join_small(per_table, subs.select(F.col("id").alias("subscription_id"), "name",
                                               "running_status", "db", "tbl"),
                        ["db", "tbl"], "right", max_rows=MAX_SUBSCRIPTIONS)
    changes = F.coalesce(F.col("changes"), F.lit(0).cast("bigint"))
    running = F.coalesce(F.col("running_status") == "RUNNING", F.lit(False))
    finding = (F.when(running & (changes == 0), F.lit("running_idle"))
               .when(~running & (changes > 0), F.lit("not_running_active"))
               .otherwise(F.lit("ok")))
    return joined.select("subscription_id", "name", "running_status", changes.alias("changes"),
                         "last_ts_ms", finding.alias("finding"))


#: Reference SQL: per-table activity.
CAPTURE_ACTIVITY_SQL = CHANGES_SQL + """
SELECT db, tbl, count(*) FILTER (op = 'c') AS n_create, count(*) FILTER (op = 'u') AS n_update,
       count(*) FILTER (op = 'd') AS n_delete, count(*) FILTER (op = 'r') AS n_snapshot,
       count(*) FILTER (op NOT IN ('c', 'u', 'd', 'r')) AS n_other, max(ts_ms) AS last_ts_ms, max(seq) AS last_seq
FROM pos GROUP BY db, tbl
"""

#: Reference SQL: hourly counts per table.
CAPTURE_ACTIVITY_HOURLY_SQL = CHANGES_SQL + """
SELECT db, tbl, to_timestamp((ts_ms // 3600000) * 3600) AS window_start, count(*) AS changes,
       count(*) FILTER (op = 'd') AS deletes
FROM pos WHERE db IS NOT NULL AND tbl IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL
"""

#: Reference SQL: counts at every roll-up level.
CHANGE_COUNTS_ROLLUP_SQL = CHANGES_SQL + """
SELECT (3 - bit_count(grouping(db, tbl, op)::INT))::INT AS level, db, tbl, op, count(*) AS changes
FROM pos GROUP BY ROLLUP (db, tbl, op)
"""

#: Reference SQL: activity sessions with a five-minute gap.
ACTIVITY_SESSIONS_SQL = CHANGES_SQL + """
, t AS (SELECT db, tbl, seq, ts_ms,
               CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY db, tbl ORDER BY ts_ms, seq) > 300000
                      OR lag(ts_ms) OVER (PARTITION BY db, tbl ORDER BY ts_ms, seq) IS NULL THEN 1 ELSE 0 END AS nw
        FROM pos WHERE db IS NOT NULL AND tbl IS NOT NULL AND ts_ms IS NOT NULL),
s AS (SELECT *, sum(nw) OVER (PARTITION BY db, tbl ORDER BY ts_ms, seq) AS sid FROM t)
SELECT db, tbl, min(ts_ms) AS session_start, max(ts_ms) AS session_end, count(*) AS changes
FROM s GROUP BY db, tbl, sid
"""

#: Reference SQL: ten hottest row keys.
HOT_KEYS_TOP_K_SQL = CHANGES_SQL + """
, k AS (SELECT db, tbl, msg_key, count(*) AS changes FROM pos
        WHERE db IS NOT NULL AND tbl IS NOT NULL AND msg_key IS NOT NULL GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY changes DESC, db, tbl, msg_key))::INT AS rank, db, tbl, msg_key, changes
FROM k ORDER BY rank LIMIT 10
"""

#: Reference SQL: subscription health.
SUBSCRIPTION_HEALTH_SQL = CHANGES_SQL + """
, t AS (SELECT db, tbl, count(*) AS changes, max(ts_ms) AS last_ts_ms FROM pos GROUP BY db, tbl)
SELECT s.id AS subscription_id, s.name, s.running_status, coalesce(t.changes, 0) AS changes, t.last_ts_ms,
       CASE WHEN s.running_status = 'RUNNING' AND coalesce(t.changes, 0) = 0 THEN 'running_idle'
            WHEN coalesce(s.running_status, '') <> 'RUNNING' AND coalesce(t.changes, 0) > 0 THEN 'not_running_active'
            ELSE 'ok' END AS finding
FROM capture_subscriptions s LEFT JOIN t ON s.db = t.db AND s.tbl = t.tbl
WHERE s.deleted_at IS NULL
"""
