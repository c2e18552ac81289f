"""Activity and delivery reports against plain counts over the feed, decoded without Spark."""

import datetime as dt
import json
from collections import Counter, defaultdict

import duckdb
import pytest

from tests.support import data_dir
from tidemark.plans import activity


def decoded(value):
    """The record in a message, without its payload wrapper; None if it is no JSON object."""
    try:
        record = json.loads(value) if value else None
    except ValueError:
        return None
    if isinstance(record, dict) and isinstance(record.get("payload"), dict):
        record = record["payload"]
    return record if isinstance(record, dict) else None


def position(record):
    source = (record or {}).get("source")
    seq = source.get("seq") if isinstance(source, dict) else None
    return seq if type(seq) is int else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request):
    """(tables folder, (key, source) by position, landed rows) of a feed."""
    folder = data_dir(request.param)
    rows = [(*row[:4], decoded(row[4]), row[4] is None) for row in duckdb.sql(f"""
        SELECT topic, kafka_partition, log_offset, msg_key, msg_value
        FROM read_parquet('{folder}/change_feed.parquet')""").fetchall()]
    changes = {position(record): (key, record["source"]) for *_, key, record, _ in rows
               if position(record) is not None and record.get("op") is not None}
    return folder, changes, rows


def test_distinct_keys_are_close_and_exact_when_few(spark, landed):
    folder, changes, _ = landed
    keys = defaultdict(set)
    for key, source in changes.values():
        if None not in (key, source.get("db"), source.get("table"), source.get("ts_ms")):
            day = dt.datetime.fromtimestamp(source["ts_ms"] / 1000, dt.timezone.utc).date()
            keys[source["db"], source["table"], day].add(key)
    got = {(r["db"], r["tbl"], r["day"]): r["keys_est"] for r in activity.distinct_keys_daily_approx(spark, folder).collect()}
    assert got == {group: len(members) for group, members in keys.items()}


def test_heavy_keys_hold_one_percent(spark, landed):
    folder, changes, _ = landed
    counts = Counter((source.get("db"), source.get("table"), key) for key, source in changes.values())
    got = {(r["db"], r["tbl"], r["msg_key"]): r["est_changes"] for r in activity.heavy_hitter_keys_approx(spark, folder).collect()}
    named = {k: n for k, n in counts.items() if None not in k}
    assert got == {k: n for k, n in named.items() if 100 * n >= sum(named.values())}
