"""Work of the decoders and streams stays in proportion to their input (all records are made up for the tests)."""

from functools import reduce

from pyspark.sql import functions as F

from tests.test_operators import env, raw
from tidemark.operators.records import decode_envelope, may_name
from tidemark.sources.feed import stream_feed
from tidemark.streaming.route import run_dedupe, stored_near


def test_filters_on_a_change_do_not_read_its_envelope_again(spark):
    records = [env("c", 1, after={"id": 1}), '{"op":"c","source":7,"after":{"id":2}}', '{"op":null,"source":{"seq":3}}', "[1]",
               '{"payload":{"op":"d","source":{"db":"shop","table":"orders","seq":4},"before":{"id":4},"after":null}}']
    tables = reduce(lambda a, b: a | b, [(F.col("db") == "shop") & (F.col("tbl") == t) for t in ("orders", "carts", "items")])
    found = decode_envelope(raw(spark, records)).where(tables)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("$.source.table") == 1
    assert [(r["seq"], r["op"], r["before"] is None, r["after"] is None) for r in found.orderBy("seq").collect()] == [
        (1, "c", True, False), (4, "d", False, True)]


def test_records_that_cannot_name_a_table_are_not_parsed(spark):
    records = [env("c", 1, after={"id": 1}), env("c", 2, tbl="carts", after={"id": 2}), env("c", 3, after={"id": 3}).replace("orders", "\\u006frders"),
               env("c", 4, tbl='a"b', after={"id": 4}), "42", None]
    assert [r["seq"] for r in decode_envelope(may_name(raw(spark, records), "orders")).orderBy("seq").collect()] == [1, 3]
    assert [r["seq"] for r in decode_envelope(may_name(raw(spark, records), 'a"b')).where(F.col("tbl") == 'a"b').collect()] == [4]


def test_remembered_events_are_kept_on_disk(spark, tmp_path):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    for run in ("one", "two"):  # each event lands twice in the first run, and all of them land again in the second
        records = [env("c", seq, after={"id": seq}) for seq in range(20)]
        raw(spark, records * 2 if run == "one" else records).coalesce(1).write.parquet(str(tmp_path / "landing" / run))
        query = run_dedupe(stream_feed(spark, str(tmp_path / "landing" / "*")), "1 hour", str(tmp_path / "out"),
                           str(tmp_path / "checkpoint"), {"availableNow": True})
        query.awaitTermination()
    state = [s for p in query.recentProgress for s in p["stateOperators"]]
    assert state and all(any(name.startswith("rocksdb") for name in s["customMetrics"]) for s in state)
    assert spark.conf.get(provider, None) == before
    assert sorted(r["seq"] for r in spark.read.parquet(str(tmp_path / "out")).collect()) == list(range(20))


def test_routing_compares_only_nearby_positions(spark):
    written = spark.range(100_000).select(F.col("id").alias("seq"), F.lit(1).cast("long").alias("subscription_id"))
    near = stored_near(written, written.where("seq in (5, 50000)"))
    assert near.where("seq in (5, 50000)").count() == 2 and near.count() < 10_000
