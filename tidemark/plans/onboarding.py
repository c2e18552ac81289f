"""Bringing a newly captured table into the lake before its schema is declared elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.images import ColumnSpec, TableSpec, decode_images
from tidemark.operators.records import decode_envelope
from tidemark.operators.state import latest_state
from tidemark.plans.common import table_changes
from tidemark.session import fresh_dir
from tidemark.sources.feed import read_feed, table_path

DELIVERIES = TableSpec("erp", "deliveries", (
    ColumnSpec("id", "BIGINT", 1, 1, "number", None, None),
    ColumnSpec("order_id", "BIGINT", 2, None, "number", None, None),
    ColumnSpec("slot_from", "INTERVAL DAY TO SECOND", 3, None, "time_micros", None, None),
    ColumnSpec("planned_at", "TIMESTAMP_NTZ", 4, None, "epoch_micros", None, "Asia/Shanghai"),
    ColumnSpec("volume", "DECIMAL(30,6)", 5, None, "base64_unscaled", 6, None),
    ColumnSpec("driver", "STRING", 6, None, "text", None, None)))


def onboard_table(raw: DataFrame, table: TableSpec, path: str) -> DataFrame:
    """Write the live rows of one table, typed and with ``decode_errors``, to ``path`` and return them."""
    state = latest_state(table_changes(decode_envelope(raw), table.db, table.tbl), table.keys)
    others = [c.name for c in table.columns if c.name not in table.keys]
    typed = decode_images(state, table, image=F.col("image")).select(*table.keys, "seq", *others, "decode_errors")
    typed.write.parquet(path)
    return raw.sparkSession.read.schema(typed.schema).parquet(path)


def onboard_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows of erp.deliveries, first captured on the following day, with values that failed to convert named."""
    return onboard_table(read_feed(spark, table_path(tables_dir, "next_day_feed")), DELIVERIES,
                         fresh_dir(spark, "deliveries"))
