"""Continuous capture: quarantine, decode, select and log changes from a stream of landed records.

Each micro-batch runs the batch operators inside ``foreachBatch``. The log
keeps one row per position across restarts and redeliveries: a batch appends
only positions that are not yet in the log partitions it touches, so a
replayed batch or a copy landing in a later run adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.records import changes as decode_changes
from tidemark.operators.routing import running_subscriptions
from tidemark.operators.skew import join_small
from tidemark.plans.feed_health import quarantine
from tidemark.sources.change_log import PARTITION_COLUMNS, change_log_rows, read_change_log, write_change_log
from tidemark.streaming.files import exists


def append_new_positions(rows: DataFrame, log_path: str) -> None:
    """Append log rows whose position is not already in the log partitions they touch."""
    spark = rows.sparkSession
    rows = rows.persist()
    try:
        new = rows
        if exists(spark, log_path):
            # One value for each table and each day that the batch touches.
            touched = rows.agg(*[F.collect_set(c).alias(c) for c in PARTITION_COLUMNS]).first()
            existing = read_change_log(spark, log_path)
            for c in PARTITION_COLUMNS:
                existing = existing.where(F.col(c).isin(touched[c]) | F.col(c).isNull())
            new = rows.join(existing.select("seq").distinct(), "seq", "left_anti")
        write_change_log(new, log_path, mode="append")
    finally:
        rows.unpersist()


def capture_batch(batch: DataFrame, subscriptions: DataFrame, table_specs, log_path: str,
                  quarantine_path: str, batch_id: int) -> None:
    """One micro-batch of capture: rejects to the quarantine sink, subscribed changes to the log.

    Each batch has its own folder of rejects, which a replay writes again.
    """
    batch = batch.persist()
    try:
        rejected = quarantine(batch, table_specs).where(F.col("reason").isNotNull())
        rejected.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        subs = running_subscriptions(subscriptions).select("db", "tbl").distinct()
        kept = join_small(decode_changes(batch), subs, ["db", "tbl"], "left_semi")
        append_new_positions(change_log_rows(kept), log_path)
    finally:
        batch.unpersist()


def run_capture(raw_stream: DataFrame, subscriptions: DataFrame, table_specs, log_path: str,
                quarantine_path: str, checkpoint: str, trigger: dict | None = None,
                name: str = "capture") -> StreamingQuery:
    """Start the capture job; it resumes from ``checkpoint`` with no gaps and no repeats.

    ``subscriptions`` is a static table, joined with each batch. ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (for example ``{"availableNow": True}``).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        capture_batch(batch, subscriptions, table_specs, log_path, quarantine_path, batch_id)

    writer = (raw_stream.writeStream.queryName(name).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
