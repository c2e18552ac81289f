"""Hourly capture lag from a stream, with state only for hours that can still change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.envelope import envelope_columns
from tidemark.operators.records import parse_records

#: Changes that take longer to land are not counted; their hour may be closed already.
LATENESS_MS = 13 * 3_600_000
#: How far event time may run behind the newest before an hour is closed: the lateness, and an hour for unsteady clocks.
CLOSED_AFTER = "14 hours"
SHARES = {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99}
#: Ranks of the percentiles are off by at most one ten-thousandth of the changes.
ACCURACY = 10_000


def hourly_lag(raw_stream: DataFrame) -> DataFrame:
    """Per table and UTC hour of the source commit: the changes and percentiles of the time they took to land.

    Copies of a change count once, with their smallest lag. An hour is final, and
    is returned once, when event time has passed it by CLOSED_AFTER; then its
    state is dropped. Records that are no changes move event time on by when they
    landed, so the source's heartbeats close the hours of quiet tables.
    """
    columns = envelope_columns(F.col("_env"))
    records = parse_records(raw_stream).select(
        "record_class", "landed_at", *[columns[name].alias(name) for name in ("seq", "db", "tbl", "ts_ms")])
    lag = F.unix_millis("landed_at") - F.col("ts_ms")
    counts = ((F.col("record_class") == "change") & F.col("seq").isNotNull() & F.col("db").isNotNull()
              & F.col("tbl").isNotNull() & (lag <= LATENESS_MS))
    timed = (records.withColumn("lag_ms", lag).withColumn("counts", F.coalesce(counts, F.lit(False)))
             .withColumn("event_time", F.when(F.col("counts"), F.timestamp_millis("ts_ms")).otherwise(F.col("landed_at")))
             .withWatermark("event_time", CLOSED_AFTER))
    # As it reads event time, this filter stays behind the watermark, which all records move on.
    changes = timed.where(F.when(F.col("event_time").isNotNull(), F.col("counts")).otherwise(False))
    once = changes.groupBy(F.window("event_time", "1 hour"), "db", "tbl", "seq").agg(F.min("lag_ms").alias("lag_ms"))
    hours = once.groupBy(F.window(F.window_time("window"), "1 hour").alias("hour"), "db", "tbl").agg(
        F.count("*").alias("changes"), F.percentile_approx("lag_ms", list(SHARES.values()), ACCURACY).alias("lags"))
    return hours.select("db", "tbl", F.col("hour.start").alias("window_start"), "changes",
                        *[F.col("lags")[k].alias(name) for k, name in enumerate(SHARES)])


def run_hourly_lag(raw_stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None,
                   name: str = "hourly-lag") -> StreamingQuery:
    """Append every closed hour to a Parquet folder; resumes from ``checkpoint``."""
    writer = (hourly_lag(raw_stream).writeStream.queryName(name).outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
