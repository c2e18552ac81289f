"""Values, operations and feeds at the edges of what the operators accept (all records are made up)."""

import base64
import json
import shutil

from pyspark.sql import functions as F

from tests.support import data_dir
from tests.test_operators import env, raw
from tidemark.operators.images import ColumnSpec, TableSpec, decode_images
from tidemark.operators.records import decode_envelope
from tidemark.operators.schema import schema_changes
from tidemark.operators.skew import max_before_in_key
from tidemark.operators.state import net_changes, row_history
from tidemark.plans import replicas
from tidemark.sources.feed import read_table
from tidemark.streaming.capture import capture_batch

SPEC = TableSpec("shop", "orders", (
    ColumnSpec("id", "BIGINT", 1, 1, "number", None, None),
    ColumnSpec("volume", "DECIMAL(38,2)", 2, None, "base64_unscaled", 2, None),
    ColumnSpec("at", "TIMESTAMP", 3, None, "iso_zoned", None, None),
    ColumnSpec("pdf", "BINARY", 4, None, "base64", None, None)))


def unscaled(value, length):
    return base64.b64encode(value.to_bytes(length, "big", signed=True)).decode()


def test_wide_decimals_and_named_failures(spark):
    images = [
        {"id": 1, "volume": unscaled(12345678901234567890123456, 12), "at": "2026-03-02T10:00:00Z", "pdf": "AQI="},
        {"id": 2, "volume": unscaled(-12345678901234567890123456, 14), "at": "2026-03-02T10:00:00+08:00"},
        {"id": 3, "volume": unscaled(-1, 20), "at": "2026-03-02 10:00:00", "pdf": "%%"},
        {"id": 4, "volume": unscaled(10**38, 16), "at": "soon"}]
    changes = decode_envelope(raw(spark, [env("c", i, after=image) for i, image in enumerate(images)]))
    rows = decode_images(changes, SPEC).orderBy("id").collect()
    assert [None if r["volume"] is None else str(r["volume"]) for r in rows] == [
        "123456789012345678901234.56", "-123456789012345678901234.56", "-0.01", None]
    assert [r["decode_errors"] for r in rows] == [[], [], ["at", "pdf"], ["volume", "at"]]


def test_truncates_end_versions_and_net_changes(spark):
    changes = decode_envelope(raw(spark, [
        env("c", 1, after={"id": 1}), env("t", 2), env("c", 3, after={"id": 2}), env("x", 4, after={"id": 2}),
        env("u", 5, before={"id": 2}, after={"id": 7})]))
    versions = {(r["row_key"], r["valid_from"]): r["valid_to"] for r in row_history(changes, ["id"]).collect()}
    assert versions == {('{"id":1}', 1): 2, ('{"id":2}', 3): 4, ('{"id":7}', 5): None}
    net = {r["row_key"]: (r["net_op"], r["before"]) for r in net_changes(changes, ["id"]).collect()}
    assert net == {'{"id":7}': ("c", None)}


def test_schema_record_without_table_changes_is_unusable(spark):
    record = json.dumps({"source": {"db": "shop", "table": "orders", "seq": 1}, "databaseName": "shop", "ddl": "ALTER",
                         "tableChanges": []})
    assert [r["usable"] for r in schema_changes(raw(spark, [record])).collect()] == [False]


def test_hot_key_over_a_long_span(spark):
    rows = spark.range(300).select(F.lit("k").alias("k"), (F.col("id") * 10**14).alias("at"), F.col("id").alias("v"))
    got = max_before_in_key(rows, ["k"], "at", "v", "best", hot_rows=50).where("v > 0 and best != v - 1")
    assert got.count() == 0


def _folder(tmp_path, spark, feed):
    for name in ("order_snapshot", "capture_subscriptions", "saved_positions", "image_columns"):
        shutil.copy(f"{data_dir('sf0.001')}/{name}.parquet", tmp_path / f"{name}.parquet")
    feed.write.parquet(str(tmp_path / "change_feed.parquet"))
    return str(tmp_path)


def test_state_follows_files_that_land_later(spark, tmp_path):
    feed = read_table(spark, data_dir("sf0.001"), "change_feed")
    early, late = feed.where("log_offset % 2 = 0"), feed.where("log_offset % 2 = 1")
    folder = _folder(tmp_path, spark, early)
    replicas.live_orders(spark, folder).count()
    late.write.mode("append").parquet(f"{folder}/change_feed.parquet")
    want = replicas.live_orders(spark, data_dir("sf0.001"))
    got = replicas.live_orders(spark, folder)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_replayed_batch_changes_neither_log_nor_quarantine(spark, tmp_path):
    subs = read_table(spark, data_dir("sf0.001"), "capture_subscriptions")
    batch = raw(spark, ["42", env("c", 1, after={"id": 1})])
    for _ in range(2):
        capture_batch(batch, subs, {}, f"{tmp_path}/log", f"{tmp_path}/rejects", 0)
    assert spark.read.parquet(f"{tmp_path}/log").count() == 1
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 1
