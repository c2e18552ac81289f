"""Histories kept by daily runs equal one build over all records (hand-written records are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from tests.test_daily_jobs import ORDERS
from tests.test_operators import env, raw
from tidemark.operators.records import changes, decode_envelope
from tidemark.operators.state import row_history
from tidemark.plans.common import both_feeds, specs
from tidemark.plans.daily import row_history_refresh
from tidemark.plans.decoding import key_by_table
from tidemark.streaming.replicate import version
from tidemark.streaming.row_versions import merge_day, row_versions

DAYS = [dt.date(2026, 3, day) for day in (2, 3, 4, 5)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_runs_equal_one_build(spark, scale):
    tables_dir = data_dir(scale)
    declared, records = specs(spark, tables_dir), both_feeds(spark, tables_dir)
    landed = {r["seq"]: r["day"] for r in decode_envelope(records).groupBy("seq").agg(F.to_date(F.min("landed_at")).alias("day")).collect()}
    whole = row_history(changes(records), lambda image: key_by_table(declared, image))
    want = {(r["db"], r["tbl"], r["row_key"], r["valid_from"], r["valid_to"], r["json"],
             max(landed[r["valid_from"]], landed[r["valid_to"]] if r["valid_to"] else DAYS[0]))
            for r in whole.withColumn("json", F.to_json("image")).collect()}
    got = [tuple(r) for r in row_history_refresh(spark, tables_dir).collect()]
    assert set(got) == want and len(got) == len(want)


@pytest.mark.parametrize("hot_rows", [2, 1000])
def test_late_changes_split_the_versions_that_they_fall_into(spark, tmp_path, hot_rows):
    root = str(tmp_path / "history")
    days = [[env("c", 10, after={"id": 1}), env("u", 50, before={"id": 1}, after={"id": 2}), env("c", 11, after={"id": 3})],
            [env("u", 30, after={"id": 1, "x": 1}), env("u", 30, after={"id": 1, "x": 1}), env("c", 10, after={"id": 1}), env("d", 60, before={"id": 2})],
            [env("t", 40), env("u", 55, after={"id": 2, "x": 2})], ["42"]]
    for number, (day, values) in enumerate(zip(DAYS, days)):
        merge_day(raw(spark, values), number, day, ORDERS, root, buckets=4, hot_rows=hot_rows)

    def versions(upto=None):
        return {(r["row_key"][6:-1], r["valid_from"], r["valid_to"], r["run_day"].day) for r in row_versions(spark, root, upto).collect()}

    assert versions(0) == {("1", 10, 50, 2), ("2", 50, None, 2), ("3", 11, None, 2)}
    assert versions(1) == {("1", 10, 30, 3), ("1", 30, 50, 3), ("2", 50, 60, 3), ("3", 11, None, 2)}
    assert versions() == {("1", 10, 30, 3), ("1", 30, 40, 4), ("2", 50, 55, 4), ("2", 55, 60, 4), ("3", 11, 40, 4)}
    done = version(spark, root)
    merge_day(raw(spark, days[0]), 1, DAYS[1], ORDERS, root, buckets=4)  # a run that is complete
    assert version(spark, root) == done and done[0] == 3
