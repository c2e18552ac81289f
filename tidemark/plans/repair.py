"""Undoing what a faulty release wrote, field by field, without losing later edits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.records import changes
from tidemark.operators.state import key_json, keyed_entries, latest_state
from tidemark.plans.common import both_feeds, table_changes
from tidemark.session import checkpoint_root, fresh_dir

#: When the faulty release was running, in UTC; its end is not included.
FAULTY_FROM = dt.datetime(2026, 3, 6, 0, tzinfo=dt.timezone.utc)
FAULTY_UNTIL = dt.datetime(2026, 3, 6, 6, tzinfo=dt.timezone.utc)
#: Fields that every write sets, so that they tell nothing about an edit.
WRITE_TIMES = ("updated_at",)


def _fields(image: Column) -> Column:
    """An image as a map of field name to VARIANT; empty for a missing image."""
    return F.coalesce(F.try_variant_get(image, "$", "map<string,variant>"), F.expr("cast(map() as map<string,variant>)"))


def _json(fields: str, name: Column) -> Column:
    return F.coalesce(F.to_json(F.try_element_at(fields, name)), F.lit("null"))


def faulty_fields(copies: DataFrame, keys: list[str], since: dt.datetime, until: dt.datetime,
                  ignored: tuple[str, ...] = WRITE_TIMES) -> DataFrame:
    """What to do about each row key changed from ``since`` up to ``until`` by source commit time.

    The row before the first such change is compared with the row after the last one and the row
    now. Output: row_key, base (the image before), now, and fields, an array of column_name, outcome, base_json
    and now_json for each field that the release changed and that still differs from before.
    ``restore`` means that nobody has edited the field since, ``conflict`` that someone has.
    Rows that the release or someone later inserted or deleted are restored only as a whole.
    """
    begin, end = (int(t.timestamp() * 1000) for t in (since, until))
    faulty = copies.where((F.col("ts_ms") >= begin) & (F.col("ts_ms") < end) & F.col("op").isin("r", "c", "u", "d"))
    arrived = (F.col("op") == "u") & (key_json(F.col("before"), keys) != key_json(F.col("after"), keys))
    entries = keyed_entries(faulty.withColumn("had", F.col("before")).withColumn("arrived", arrived), keys, carry=["had", "arrived"])
    had = F.when(F.col("implied") | ~F.coalesce("arrived", F.lit(False)), F.col("had"))
    spans = entries.groupBy("row_key").agg(F.min_by(F.struct(had.alias("image")), "seq").alias("first"),
                                           F.max_by(F.struct("image"), "seq").alias("last"))
    rows = (spans.join(latest_state(copies, keys).select("row_key", F.col("image").alias("now")), "row_key", "left")
            .select("row_key", F.col("first.image").alias("base"), F.col("last.image").alias("bad"), "now"))
    checkpoint_root(copies.sparkSession)
    rows = rows.select("*", *[_fields(F.col(c)).alias(f"{c}_fields") for c in ("base", "bad", "now")]).checkpoint()
    names = F.array_except(F.array_distinct(F.concat(*[F.map_keys(f"{c}_fields") for c in ("base", "bad", "now")])),
                           F.array(*[F.lit(name) for name in ignored]).cast("array<string>"))
    rows = rows.withColumn("values", F.transform(names, lambda name: F.struct(
        name.alias("column_name"), *[_json(f"{c}_fields", name).alias(c) for c in ("base", "bad", "now")])))
    whole = F.col("base").isNotNull() & F.col("bad").isNotNull() & F.col("now").isNotNull()
    unedited = F.forall("values", lambda v: v["now"] == v["bad"])
    rows = rows.withColumn("whole", whole).withColumn("unedited", unedited)
    differing = F.filter("values", lambda v: (v["base"] != v["bad"]) & (v["base"] != v["now"]))
    return rows.select("row_key", "base", "now", F.transform(differing, lambda v: F.struct(
        v["column_name"].alias("column_name"),
        F.when(F.col("unedited") | (F.col("whole") & (v["now"] == v["bad"])), "restore").otherwise("conflict").alias("outcome"),
        v["base"].alias("base_json"), v["now"].alias("now_json"))).alias("fields")).where(F.size("fields") > 0)


def repaired_rows(live: DataFrame, faults: DataFrame) -> DataFrame:
    """Live rows (row_key, image) with all ``restore`` fields as they were before: row_key, row_json.

    Rows that the release inserted go, and those that it deleted come back;
    conflicts stay as they are now.
    """
    restored = F.filter("fields", lambda f: f["outcome"] == "restore")
    fixes = faults.select("row_key", "base", restored.alias("restored")).where(F.size("restored") > 0)
    rows = live.select("row_key", "image").join(fixes, "row_key", "full")
    kept = F.map_filter(_fields(F.col("image")), lambda name, value: ~F.exists("restored", lambda f: f["column_name"] == name))
    old = F.map_from_entries(F.transform("restored", lambda f: F.struct(f["column_name"], F.parse_json(f["base_json"]))))
    row_json = (F.when(F.col("restored").isNull(), F.to_json("image"))
                .when(F.col("base").isNull() | F.col("image").isNull(), F.to_json("base"))
                .otherwise(F.to_json(F.map_concat(kept, old))))
    return rows.select("row_key", row_json.alias("row_json")).where("row_json is not null")


def undo_faulty_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of shop.orders to put back after the faulty release; the repaired orders are written beside it."""
    orders = table_changes(changes(both_feeds(spark, tables_dir)), "shop", "orders")
    faults = faulty_fields(orders, ["id"], FAULTY_FROM, FAULTY_UNTIL).checkpoint()
    repaired_rows(latest_state(orders, ["id"]), faults).write.parquet(fresh_dir(spark, "repaired-orders"))
    number = F.get_json_object("row_key", "$.id").cast("long")
    return faults.select(number.alias("id"), F.inline("fields"))
