"""Laws the state and ordering operators must obey, checked on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir, rows_of_spark
from tidemark.operators import skew
from tidemark.operators.records import changes
from tidemark.operators.state import keyed_entries, latest_per_key, row_history
from tidemark.plans import capture, history, replicas
from tidemark.plans.common import all_changes, feed, table_changes
from tidemark.sources.feed import read_table


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_current_versions_equal_live_rows(spark, tables):
    hist = history.order_row_history(spark, tables).where("is_current").select("id", F.col("valid_from").alias("seq"))
    live = replicas.live_orders(spark, tables).select("id", "seq")
    assert rows_of_spark(hist) == rows_of_spark(live)


def test_versions_never_overlap(spark, tables):
    hist = history.stock_row_history(spark, tables)
    bad = hist.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from")))
    assert bad.count() == 0


def test_hot_key_ranges_match_plain_windows(spark, tables):
    ch = table_changes(all_changes(spark, tables), "erp", "stock")
    plain = row_history(ch, ["sku", "warehouse"]).select("row_key", "valid_from", "valid_to")
    split = row_history(ch, ["sku", "warehouse"], hot_rows=7).select("row_key", "valid_from", "valid_to")
    assert rows_of_spark(plain) == rows_of_spark(split)


def test_prefix_max_ranges_match_plain_windows(spark, tables):
    pos = all_changes(spark, tables).where(F.col("msg_key").isNotNull()).select(
        "db", "tbl", "msg_key", "seq", F.unix_micros("first_landed_at").alias("t"))
    keys = ["db", "tbl", "msg_key"]
    plain = skew.max_before_in_key(pos, keys, "t", "seq", "m")
    split = skew.max_before_in_key(pos, keys, "t", "seq", "m", hot_rows=5)
    assert rows_of_spark(plain) == rows_of_spark(split)


def test_merge_in_parts_in_any_order(spark, tables):
    ch = table_changes(changes(feed(spark, tables)), "shop", "orders")
    entries = keyed_entries(ch, ["id"]).select("row_key", "seq", "op")
    whole = latest_per_key(entries, ["row_key"])
    early, late = entries.where("seq % 3 = 0"), entries.where("seq % 3 <> 0")
    step1 = latest_per_key(late, ["row_key"])
    step2 = latest_per_key(step1.unionByName(early), ["row_key"])
    assert rows_of_spark(whole) == rows_of_spark(step2)


def test_positions_then_incremental_run_is_empty(spark, tables):
    positions = capture.latest_positions(spark, tables)
    run = capture.incremental_run(all_changes(spark, tables).where(F.col("db").isNotNull() & F.col("tbl").isNotNull()),
                                  positions)
    assert run.count() == 0


def test_bootstrap_equals_live_orders(spark, tables):
    boot = history.bootstrap_order_replica(spark, tables)
    live = replicas.live_orders(spark, tables).drop("seq")
    assert rows_of_spark(boot.select(*live.columns)) == rows_of_spark(live)


def test_snapshot_records_keep_rows(spark, tables):
    snap = read_table(spark, tables, "order_snapshot")
    recs = history.snapshot_orders_as_changes(spark, tables)
    assert recs.count() == snap.count() and recs.where("op <> 'r'").count() == 0
