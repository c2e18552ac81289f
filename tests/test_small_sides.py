"""Tables with a row for each captured table are sent to every task, so no task gets all rows of one table."""

import pytest

from tidemark.plans.capture import incremental_run
from tidemark.streaming.replicate import merge_entries
from tidemark.streaming.row_versions import with_ends

ENTRIES = "db string, tbl string, row_key string, seq long, op string, row_json string, bucket int"


@pytest.fixture
def joins(spark, capsys):
    """The joins of a plan for which Spark has no reason of its own to send a side to every task."""
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def of(df):
        df.explain()
        plan = capsys.readouterr().out
        return plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")

    yield of
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


def test_saved_positions_are_sent_to_the_changes(spark, joins):
    changes = spark.createDataFrame([(1, "a", "t"), (5, "a", "t"), (3, None, "t")], "seq long, db string, tbl string")
    saved = spark.createDataFrame([("a", "t", 1)], "db string, tbl string, seq long")
    run = incremental_run(changes, saved)
    found, shuffled = joins(run)
    assert found >= 2 and shuffled == 0
    assert {(r["seq"], r["new_seq"]) for r in run.collect()} == {(5, 5), (3, 3)}


def test_truncates_are_sent_to_the_entries(spark, joins):
    entries = spark.createDataFrame([("a", "t", "k", 1, "c", "{}", 0), ("a", "t", None, 2, "t", None, 0), ("a", "t", "l", 3, "c", "{}", 0)],
                                    ENTRIES)
    merged = merge_entries(entries)
    assert joins(merged) == (1, 0)
    assert {(r["row_key"], r["seq"]) for r in merged.collect()} == {(None, 2), ("l", 3)}


def test_truncates_are_sent_to_the_events(spark, joins):
    rows = [("a", "t", "k", 1, "c", "{}", 0), ("a", "t", None, 2, "t", None, 0), ("a", "t", "k", 3, "u", "{}", 0)]
    events = spark.createDataFrame(rows, ENTRIES).selectExpr(
        "*", "date'2024-01-01' landed", "cast(null as long) valid_to", "cast(null as date) ended")
    ended = with_ends(events.where("row_key is not null"), events.where("row_key is null"), 100)
    assert joins(ended) == (1, 0)
    assert {(r["seq"], r["valid_to"]) for r in ended.collect()} == {(1, 2), (3, None)}
