"""Operator behaviour on small hand-built records (all values are made up for the tests)."""

import datetime as dt
import decimal
import json

from pyspark.sql import functions as F
from tidemark.operators.images import ColumnSpec, TableSpec, decode_images
from tidemark.operators.records import classify_records, decode_envelope, distinct_positions
from tidemark.operators.state import keyed_entries, latest_per_key, latest_state, net_changes, row_history
from tidemark.sources.feed import RAW_FEED_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def raw(spark, values, topic="t"):
    rows = [(topic, 0, i, None, v, T0 + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RAW_FEED_SCHEMA)


def env(op, seq, db="shop", tbl="orders", before=None, after=None, ts=1000):
    return json.dumps({"op": op, "source": {"db": db, "table": tbl, "ts_ms": ts, "seq": seq},
                       "before": before, "after": after})


def test_record_classes(spark):
    values = [None, '{"op":', "42", "[1]", "null",
              '{"source":{"db":"shop"},"ddl":"ALTER TABLE orders ADD note TEXT"}',
              '{"op":null,"source":{"db":"shop"}}', '{"op":"c","source":null}', '{"op":"c","source":{}}',
              '{"op":"d","source":{"db":"shop"},"before":{"k":1}}', '{"op":"t","source":{"db":"shop"}}',
              '{"schema":{},"payload":{"op":"c","source":{"seq":1}}}']
    got = [r["class"] for r in classify_records(raw(spark, values)).orderBy("log_offset").collect()]
    assert got == ["tombstone", "malformed", "non_struct", "non_struct", "non_struct", "schema_change",
                   "incomplete", "incomplete", "change", "change", "change", "change"]


def test_change_needs_integer_position_and_copies_count_once(spark):
    values = [env("c", 5, after={"id": 1}), env("c", 5, after={"id": 1}), env("c", "6", after={"id": 2}),
              env("c", 7.5, after={"id": 3})]
    ch = distinct_positions(decode_envelope(raw(spark, values)))
    assert [r["seq"] for r in ch.collect()] == [5]


SPEC = TableSpec("shop", "things", (
    ColumnSpec("id", "BIGINT", 1, 1, "number", None, None),
    ColumnSpec("total", "DECIMAL(12,2)", 2, None, "base64_unscaled", 2, None),
    ColumnSpec("amount", "DECIMAL(38,3)", 3, None, "number", 3, None),
    ColumnSpec("born", "DATE", 4, None, "epoch_days", None, None),
    ColumnSpec("at", "TIMESTAMP_NTZ", 5, None, "epoch_millis", None, "Asia/Shanghai"),
    ColumnSpec("price", "DECIMAL(10,4)", 6, None, "decimal_string", 4, None),
    ColumnSpec("ok", "BOOLEAN", 7, None, "boolean", None, None),
))


def test_decoding_never_guesses(spark):
    images = [
        '{"id":1,"total":"/zg=","amount":12345678901234567.891,"born":0,"at":0,"price":"1.5","ok":true}',
        '{"id":1.7,"total":"BLXx","amount":1.2345,"born":"0000-00-00","at":"x","price":"1.23456","ok":"yes"}',
        '{"id":"abc","total":null}',
    ]
    df = spark.createDataFrame([(i, "c", v) for i, v in enumerate(images)], "seq long, op string, a string")
    df = df.select("seq", "op", F.lit(None).cast("variant").alias("before"), F.parse_json("a").alias("after"))
    out = decode_images(df, SPEC).orderBy("seq").collect()
    assert out[0]["total"] == decimal.Decimal("-2.00")
    assert out[0]["amount"] == decimal.Decimal("12345678901234567.891")
    assert out[0]["born"] == dt.date(1970, 1, 1) and out[0]["at"] == dt.datetime(1970, 1, 1)
    assert out[0]["decode_errors"] == []
    assert out[1]["id"] is None and out[1]["total"] == decimal.Decimal("3087.21")
    assert out[1]["decode_errors"] == ["id", "amount", "born", "at", "price", "ok"]
    assert out[2]["decode_errors"] == ["id"] and out[2]["total"] is None


def frame(spark, rows):
    """Change frame from (seq, op, before, after) with made-up images."""
    data = [("shop", "t", op, s, json.dumps(b) if b is not None else None, json.dumps(a) if a is not None else None)
            for s, op, b, a in rows]
    df = spark.createDataFrame(data, "db string, tbl string, op string, seq long, b string, a string")
    return df.select("db", "tbl", "op", "seq", F.try_parse_json("b").alias("before"),
                     F.try_parse_json("a").alias("after"))


def live_keys(df):
    return sorted((r["row_key"], r["seq"]) for r in df.collect())


def test_latest_state_key_moves_truncates_and_late_changes(spark):
    ch = frame(spark, [
        (1, "c", None, {"id": 1}), (2, "c", None, {"id": 2}), (3, "u", {"id": 2}, {"id": 3}),
        (4, "t", None, None), (5, "c", None, {"id": 4}), (6, "d", {"id": 4}, None),
        (7, "c", None, {"id": 4}), (0, "c", None, {"id": 9}),
    ])
    assert live_keys(latest_state(ch, ["id"])) == [('{"id":4}', 7)]
    assert live_keys(latest_state(ch, ["id"], as_of=3)) == [('{"id":1}', 1), ('{"id":3}', 3), ('{"id":9}', 0)]
    shuffled = ch.union(ch).orderBy(F.rand(7))
    assert live_keys(latest_state(shuffled, ["id"])) == [('{"id":4}', 7)]


def test_history_and_net_changes(spark):
    ch = frame(spark, [
        (1, "r", None, {"id": 1, "v": 1}), (2, "u", {"id": 1, "v": 1}, {"id": 1, "v": 2}),
        (3, "c", None, {"id": 2}), (4, "d", {"id": 2}, None), (5, "d", {"id": 1, "v": 2}, None),
        (6, "c", None, {"id": 1, "v": 3}), (7, "u", {"id": 3}, {"id": 4}),
    ])
    hist = sorted((r["row_key"], r["valid_from"], r["valid_to"]) for r in row_history(ch, ["id"]).collect())
    assert hist == [('{"id":1}', 1, 2), ('{"id":1}', 2, 5), ('{"id":1}', 6, None), ('{"id":2}', 3, 4),
                    ('{"id":4}', 7, None)]
    net = {r["row_key"]: r["net_op"] for r in net_changes(ch, ["id"]).collect()}
    assert net == {'{"id":1}': "r", '{"id":3}': "d", '{"id":4}': "c"}


def test_only_the_latest_entry_of_a_task_is_shuffled(spark):
    changes = decode_envelope(raw(spark, [env("c", 1, after={"id": 1}), env("u", 2, after={"id": 1})]))
    top = latest_per_key(keyed_entries(changes, ["id"]), ["db", "tbl", "row_key"])
    assert "WindowGroupLimit" in top._jdf.queryExecution().executedPlan().toString()


def test_a_filter_on_decoded_values_repeats_no_decoding(spark):
    changes = decode_envelope(raw(spark, [env("c", 1, after={"id": 1, "total": "x"})]))
    decoded = decode_images(changes, SPEC)
    spark.conf.set("spark.sql.debug.maxToStringFields", 10_000)
    try:
        plans = [frame._jdf.queryExecution().optimizedPlan().toString().lower()
                 for frame in (decoded, decoded.where("size(decode_errors) > 0 and id is not null"))]
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plans[0].count("variant") == plans[1].count("variant") > 0
