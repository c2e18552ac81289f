"""Hourly lag from a stream that is stopped and started again (all records are made up for the test)."""

import datetime as dt

from tests.test_operators import env
from tidemark.sources.feed import RAW_FEED_SCHEMA, stream_feed
from tidemark.streaming.lag import run_hourly_lag

DAY = dt.datetime(2026, 3, 2)
HOUR_MS = 3_600_000


def test_hours_are_closed_once_and_leave_the_state(spark, tmp_path):
    start = int(DAY.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)

    def land(run, records):
        rows = [("t", 0, i, None, value, DAY + dt.timedelta(milliseconds=at)) for i, (value, at) in enumerate(records)]
        spark.createDataFrame(rows, RAW_FEED_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "landing" / run))
        query = run_hourly_lag(stream_feed(spark, str(tmp_path / "landing" / "*")), str(tmp_path / "lag"), str(tmp_path / "checkpoint"),
                               {"availableNow": True})
        query.awaitTermination()
        return [s["numRowsTotal"] for s in query.lastProgress["stateOperators"]]

    def change(seq, at, tbl="orders"):
        return env("c", seq, tbl=tbl, after={"id": seq}, ts=start + at)

    first = [(change(i, i * 1000), i * 1000 + 10 * i) for i in range(1, 101)]
    land("one", [*first, (change(7, 7000), 900_000), ("42", 5), (change(200, 0, None), 9)])
    # 12 hours late and counted; 14 hours late and left out; another copy; another hour.
    land("two", [(change(300, 5), 12 * HOUR_MS), (change(301, 5), 14 * HOUR_MS), (change(8, 8000), 12 * HOUR_MS), (change(400, 12 * HOUR_MS), 12 * HOUR_MS + 1)])
    left = land("three", [('"heartbeat"', 72 * HOUR_MS)])
    got = {(r["window_start"].hour, r["changes"], r["p50_ms"], r["p95_ms"], r["p99_ms"]) for r in spark.read.parquet(str(tmp_path / "lag")).collect()}
    assert got == {(0, 101, 510, 960, 1000), (12, 1, 1, 1, 1)}
    assert left == [0, 0]
