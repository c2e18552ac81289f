"""Continuous routing of changes to running subscriptions, and watermark de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.records import changes as decode_changes, decode_envelope
from tidemark.operators.routing import route_changes
from tidemark.streaming.files import exists

#: Settings of a query whose state is kept on the local disks, with a fixed amount of memory for each executor.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
}

#: Positions are compared with earlier output in blocks of two to this power.
BLOCK_BITS = 12
FANOUT_COLUMNS = ["seq", "subscription_id", "db", "tbl", "op", "stream_id", "topic_prefix"]


def stored_near(written: DataFrame, routed: DataFrame) -> DataFrame:
    """Written (seq, subscription_id) pairs in the blocks of positions that ``routed`` touches.

    One number for each block is sent to every task, so what is compared depends on the batch, not on all that was written.
    """
    block = F.shiftright("seq", BLOCK_BITS).alias("block")
    touched = F.broadcast(routed.select(block).distinct())
    return written.select("seq", "subscription_id", block).join(touched, "block", "left_semi").drop("block")


def fanout_batch(batch: DataFrame, subscriptions: DataFrame, out_path: str) -> None:
    """Route one micro-batch and append (position, subscription) pairs not yet written.

    Output is partitioned by stream id: one folder per subscription stream.
    """
    spark = batch.sparkSession
    routed = route_changes(decode_changes(batch), subscriptions).select(*FANOUT_COLUMNS).persist()
    try:
        new = routed
        if exists(spark, out_path):
            streams = [r["stream_id"] for r in routed.select("stream_id").distinct().collect()]
            written = spark.read.parquet(out_path).where(F.col("stream_id").isin(*streams))
            new = routed.join(stored_near(written, routed), ["seq", "subscription_id"], "left_anti")
        new.write.mode("append").partitionBy("stream_id").parquet(out_path)
    finally:
        routed.unpersist()


def run_fanout(raw_stream: DataFrame, subscriptions: DataFrame, out_path: str, checkpoint: str,
               trigger: dict | None = None, name: str = "fanout") -> StreamingQuery:
    """Start routing; the subscription table is static for the life of the query."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        fanout_batch(batch, subscriptions, out_path)

    writer = (raw_stream.writeStream.queryName(name).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def dedupe_within_watermark(raw_stream: DataFrame, delay: str) -> DataFrame:
    """Drop redelivered copies of an event within an event-time watermark (bounded state).

    Identity is (db, tbl, msg_key, seq, op); event time is the source commit
    time, or the landing time where that is missing. ``delay`` must exceed the
    longest known lateness: records further behind the newest event time are
    dropped, also first deliveries. Use the replica merge (idempotent by
    position) when no such bound is known.
    """
    ch = decode_envelope(raw_stream).withColumn("event_time", F.coalesce(F.timestamp_millis("ts_ms"), F.col("landed_at")))
    return (ch.where(F.col("event_time").isNotNull())
            .withWatermark("event_time", delay)
            .dropDuplicatesWithinWatermark(["db", "tbl", "msg_key", "seq", "op"])
            .select("db", "tbl", "msg_key", "seq", "op", "event_time", "landed_at"))


def run_dedupe(raw_stream: DataFrame, delay: str, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start writing de-duplicated changes to ``out_path``.

    All events within the watermark are remembered. They are kept on disk, so that memory does not
    grow with them; the session's own settings are as before once the query has started.
    """
    conf = raw_stream.sparkSession.conf
    given = {name: conf.get(name, None) for name in STATE_ON_DISK}
    writer = (dedupe_within_watermark(raw_stream, delay).writeStream.format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    try:
        for name, value in STATE_ON_DISK.items():
            conf.set(name, value)
        return writer.start()
    finally:
        for name, value in given.items():
            conf.unset(name) if value is None else conf.set(name, value)
