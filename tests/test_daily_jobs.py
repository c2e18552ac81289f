"""Replicas by key bucket, the daily jobs on them, erasure and error status (all records are made up)."""

import base64
import datetime as dt
import json

from pyspark.sql import functions as F

from tests.support import data_dir
from tests.test_operators import env, raw
from tidemark.operators.images import ColumnSpec, TableSpec
from tidemark.operators.records import decode_envelope
from tidemark.plans import common, daily, replicas
from tidemark.plans.erasure import PERSONAL_FIELDS, erase_gone_rows
from tidemark.plans.onboarding import DELIVERIES, onboard_table
from tidemark.streaming.replicate import changed_rows, live_rows, merge_batch, version

ORDERS = {("shop", "orders"): TableSpec("shop", "orders", (ColumnSpec("id", "BIGINT", 1, 1, "number", None, None),))}


def keys(rows):
    return {(r["row_key"], r["seq"]) for r in rows.collect()}


def test_batches_rewrite_only_the_buckets_of_their_keys(spark, tmp_path):
    root = str(tmp_path / "replica")
    merge_batch(raw(spark, [env("c", 10 + i, after={"id": i}) for i in range(40)]), 0, ORDERS, root)
    moved = [env("u", 100, before={"id": 1}, after={"id": 99}), env("u", 5, after={"id": 2}), env("d", 101, before={"id": 3})]
    merge_batch(raw(spark, moved), 1, ORDERS, root)
    before, after = version(spark, root, 0)[1], version(spark, root, 1)[1]
    assert 1 <= sum(before.get(bucket) != folder for bucket, folder in after.items()) <= 4
    want = {(f'{{"id":{i}}}', 10 + i) for i in range(40) if i not in (1, 3)} | {('{"id":99}', 100)}
    assert keys(live_rows(spark, root)) == want
    assert live_rows(spark, root).groupBy("bucket").agg(F.count_distinct("bucket_batch").alias("n")).where("n > 1").count() == 0
    assert keys(changed_rows(spark, root, 0, 1)) == {('{"id":1}', 11), ('{"id":3}', 13), ('{"id":99}', 100)}
    merge_batch(raw(spark, moved), 1, ORDERS, root)  # a replay
    assert version(spark, root)[1] == after


def test_late_changes_revive_neither_deleted_nor_truncated_rows(spark, tmp_path):
    root = str(tmp_path / "replica")
    merge_batch(raw(spark, [env("d", 20, before={"id": 1}), env("t", 30), env("c", 31, after={"id": 2})]), 0, ORDERS, root)
    merge_batch(raw(spark, [env("c", 10, after={"id": 1}), env("c", 29, after={"id": 5})]), 1, ORDERS, root)
    assert keys(live_rows(spark, root)) == {('{"id":2}', 31)}


def test_erasure_judges_each_image_by_its_own_key(spark):
    def person(number):
        return {"id": number, "email": "a@example.com", "full_name": "Ann Example", "birth_date": 1, "tier": "gold"}

    changes = decode_envelope(raw(spark, [
        env("c", 1, after=person(1)), env("u", 2, before=person(1), after=person(2)), env("c", 3, after=person(3)),
        env("d", 4, before=person(3)), env("c", 5, after=person(3)), env("c", 5, after=person(3))]))
    rows = {r["seq"]: r for r in erase_gone_rows(changes, ["id"], PERSONAL_FIELDS).collect()}
    gone = {"id": 1, "email": None, "full_name": None, "birth_date": None, "tier": "gold"}
    assert json.loads(rows[1]["after_json"]) == gone and rows[1]["before_json"] is None and rows[1]["erased"]
    assert json.loads(rows[2]["before_json"]) == gone and json.loads(rows[2]["after_json"]) == person(2)
    assert [rows[n]["erased"] for n in (1, 2, 3, 4, 5)] == [True, True, False, False, False]


def test_new_table_is_typed_and_names_bad_values(spark, tmp_path):
    wide = base64.b64encode((-12345678901234567890123456).to_bytes(12, "big", signed=True)).decode()
    images = [{"id": 1, "order_id": 7, "slot_from": -90_000_000_001, "planned_at": 1_000_001, "volume": wide, "driver": " A "},
              {"id": 2, "order_id": "x", "slot_from": "soon", "planned_at": 1.5, "volume": "??", "driver": None}]
    found = onboard_table(raw(spark, [env("c", i, "erp", "deliveries", after=v) for i, v in enumerate(images)]),
                          DELIVERIES, str(tmp_path / "deliveries")).orderBy("id").collect()
    assert found[0]["slot_from"] == dt.timedelta(microseconds=-90_000_000_001)
    assert found[0]["planned_at"] == dt.datetime(1970, 1, 1, 0, 0, 1, 1)
    assert str(found[0]["volume"]) == "-12345678901234567890.123456" and found[0]["driver"] == " A "
    assert [r["decode_errors"] for r in found] == [[], ["order_id", "slot_from", "planned_at", "volume"]]


def test_refreshed_order_mart_equals_a_rebuild(spark):
    tables_dir = data_dir("odd")
    declared = common.specs(spark, tables_dir)

    def rebuilt(feed):
        changes = decode_envelope(feed)
        return {tuple(r) for r in daily.order_mart(*[
            replicas.typed_live_table(changes, declared[name])
            for name in (("shop", "orders"), ("shop", "customers"), ("billing", "invoices"))]).collect()}

    mart = [tuple(r) for r in daily.order_mart_refresh(spark, tables_dir).collect()]
    before = rebuilt(common.feed(spark, tables_dir))
    assert {r[:-1] for r in mart} == rebuilt(common.both_feeds(spark, tables_dir))
    assert all(r[-1] == (r[:-1] not in before) for r in mart)
