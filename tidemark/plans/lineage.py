"""Jobs that follow rows through changes of their key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.variant import field, is_integer
from tidemark.operators.lineage import KEY, follow_rows, key_steps
from tidemark.operators.records import decode_envelope
from tidemark.operators.skew import DEFAULT_HOT_ROWS, max_before_in_key, next_in_key
from tidemark.operators.state import keyed_entries, latest_state
from tidemark.plans.common import both_feeds, feed, specs, table_changes
from tidemark.plans.decoding import key_by_table
from tidemark.session import fresh_dir
from tidemark.sources.feed import read_feed, table_path
from tidemark.streaming.replicate import changed_rows, merge_batch


def row_patch(gone: DataFrame, new: DataFrame, steps: DataFrame) -> DataFrame:
    """The changes to rows that turn one state into a later one, with each row known by where it was before.

    ``gone`` are live rows (db, tbl, row_key, seq, row_json) of the earlier state that the
    later one has not as they were, ``new`` those of the later state that the earlier one
    had not, and ``steps`` the key steps of the changes in between. Rows that end as they
    began are left out. Output: db, tbl, action, old_key, new_key, row_json.
    """
    began = gone.select(*KEY, "seq", F.lit("c").alias("op"), F.lit(False).alias("moved"))
    origins = follow_rows(began.unionByName(steps)).where("live").select(*KEY, "first")
    old = gone.select("db", "tbl", F.col("seq").alias("first"), F.col("row_key").alias("old_key"), F.col("row_json").alias("old_json"))
    kept = (new.join(origins, KEY, "left").select("db", "tbl", "first", F.col("row_key").alias("new_key"), "row_json")
            .join(old, ["db", "tbl", "first"], "full"))
    action = (F.when(F.col("new_key").isNull(), "delete").when(F.col("old_key").isNull(), "insert")
              .when((F.col("old_key") != F.col("new_key")) | ~F.col("old_json").eqNullSafe(F.col("row_json")), "update"))
    return kept.select("db", "tbl", action.alias("action"), "old_key", "new_key", "row_json").where("action is not null")


def daily_row_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest patch that brings a copy of all declared tables up to the next day.

    Removing the rows of all old keys and then adding those of all new keys gives
    the next day's tables. Only key buckets with a change are compared.
    """
    tables, root = specs(spark, tables_dir), fresh_dir(spark, "patched-replica")
    next_day = read_feed(spark, table_path(tables_dir, "next_day_feed"))
    merge_batch(feed(spark, tables_dir), 0, tables, root)
    merge_batch(next_day, 1, tables, root)
    changed = changed_rows(spark, root, 0, 1)
    steps = key_steps(decode_envelope(next_day), lambda image: key_by_table(tables, image))
    return row_patch(changed.where("bucket_batch = 0"), changed.where("bucket_batch = 1"), steps)


def _integer(image: Column, name: str) -> Column:
    value = field(image, name)
    return F.when(is_integer(value), F.try_variant_get(value, "$", "bigint"))


def reference_positions(copies: DataFrame, keys: list[str], reference: str, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Since when each live row of a table has had its present value of the integer field ``reference``.

    Output: row_key, image, the field, and since, the lowest position from which on
    every change of the key left that value there.
    """
    live = latest_state(copies, keys).select("row_key", "image", _integer(F.col("image"), reference).alias(reference))
    entries = (keyed_entries(copies, keys).select("row_key", "seq", "op", _integer(F.col("image"), reference).alias("value"))
               .dropDuplicates(["row_key", "seq"]))
    nexted = next_in_key(entries, ["row_key"], "seq", "next", hot_rows)
    same = F.col("op").isin("r", "c", "u") & F.col("value").eqNullSafe(F.col(reference))
    since = nexted.join(live.select("row_key", reference), "row_key").groupBy("row_key").agg(
        F.coalesce(F.max(F.when(~same, F.col("next"))), F.min("seq")).alias("since"))
    return live.join(since, "row_key")


def invoice_order_relink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each live invoice with the order it was written for, under the id which that order has now."""
    copies = decode_envelope(both_feeds(spark, tables_dir))
    invoices = reference_positions(table_changes(copies, "billing", "invoices"), ["id"], "order_id").select(
        _integer(F.col("image"), "id").alias("id"), "order_id", "since").checkpoint()
    stays = follow_rows(key_steps(table_changes(copies, "shop", "orders"), ["id"])).checkpoint()

    held = stays.select("row_key", F.col("stay").alias("at"), F.col("stay").alias("held"), F.lit(None).cast("long").alias("id"))
    asked = invoices.where(F.col("order_id").isNotNull()).select(
        F.to_json(F.struct(F.col("order_id").alias("id"))).alias("row_key"), (F.col("since") + 1).alias("at"),
        F.lit(None).cast("long").alias("held"), "id")
    found = (max_before_in_key(held.unionByName(asked), ["row_key"], "at", "held", "stay")
             .where("id is not null and stay is not null").select("id", "stay"))
    orders = stays.groupBy("first").agg(
        F.max("moves").alias("all_moves"), F.max(F.when(F.col("live"), F.get_json_object("row_key", "$.id"))).alias("now"))
    linked = found.join(stays.select("stay", "first", "moves"), "stay").join(orders, "first").select(
        "id", F.col("now").cast("long").alias("current_order_id"), (F.col("all_moves") - F.col("moves")).cast("int").alias("moves"))
    state = F.when(F.col("moves").isNull(), "unknown").when(F.col("current_order_id").isNull(), "gone").otherwise("live")
    return invoices.join(linked, "id", "left").select(
        "id", "order_id", "current_order_id", F.coalesce("moves", F.lit(0)).alias("moves"), state.alias("state"))
