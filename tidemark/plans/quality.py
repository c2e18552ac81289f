"""Rule checks on the capture configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.quality import check_required, key_conflicts
from tidemark.sources.feed import read_table

#: The save rules for a capture subscription.
NOT_BLANK = ["name", "hostname", "port", "db", "tbl"]
NOT_NULL = ["datasource_type"]
UNIQUE_KEYS = {"name": ["name"], "endpoint": ["hostname", "port", "db", "tbl"]}


def subscription_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing required fields and unique-key clashes per live subscription."""
    live = read_table(spark, tables_dir, "capture_subscriptions").where(F.col("deleted_at").isNull())
    checked = key_conflicts(check_required(live, NOT_BLANK, NOT_NULL), "id", UNIQUE_KEYS)
    return checked.select("id", "missing", "clashes")


#: Reference SQL: subscription rule checks.
SUBSCRIPTION_VALIDATION_SQL = """
WITH s AS (SELECT * FROM capture_subscriptions WHERE deleted_at IS NULL),
n AS (SELECT name, count(*) AS c FROM s WHERE name IS NOT NULL GROUP BY name),
e AS (SELECT hostname, port, db, tbl, count(*) AS c FROM s
      WHERE hostname IS NOT NULL AND port IS NOT NULL AND db IS NOT NULL AND tbl IS NOT NULL GROUP BY ALL)
SELECT s.id,
  list_filter([CASE WHEN s.name IS NULL OR regexp_full_match(s.name, '\\s*') THEN 'name' END,
               CASE WHEN s.hostname IS NULL OR regexp_full_match(s.hostname, '\\s*') THEN 'hostname' END,
               CASE WHEN s.port IS NULL OR regexp_full_match(s.port, '\\s*') THEN 'port' END,
               CASE WHEN s.db IS NULL OR regexp_full_match(s.db, '\\s*') THEN 'db' END,
               CASE WHEN s.tbl IS NULL OR regexp_full_match(s.tbl, '\\s*') THEN 'tbl' END,
               CASE WHEN s.datasource_type IS NULL THEN 'datasource_type' END], lambda x: x IS NOT NULL) AS missing,
  list_filter([CASE WHEN n.c > 1 THEN 'name' END, CASE WHEN e.c > 1 THEN 'endpoint' END], lambda x: x IS NOT NULL) AS clashes
FROM s LEFT JOIN n ON s.name = n.name
LEFT JOIN e ON s.hostname = e.hostname AND s.port = e.port AND s.db = e.db AND s.tbl = e.tbl
"""
