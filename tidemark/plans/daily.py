"""Jobs that run once for each day of landed records, on top of what the last run left."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.images import TableSpec, decode_images
from tidemark.plans.common import both_feeds, feed, landed_days, specs
from tidemark.session import fresh_dir
from tidemark.sources.feed import read_feed, table_path
from tidemark.streaming.replicate import changed_rows, live_rows, merge_batch
from tidemark.streaming.row_versions import merge_day, row_versions


def incremental_replica_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live rows of every declared table after each daily run, which reads only the records landed that day."""
    records, tables, root = feed(spark, tables_dir), specs(spark, tables_dir), fresh_dir(spark, "daily-replicas")
    days, counts = [], []
    for number, (day, landed) in enumerate(landed_days(records)):
        days.append(day)
        merge_batch(landed, number, tables, root)
        counts.append(live_rows(spark, root, number).groupBy("db", "tbl").agg(F.count("*").alias("live_rows"))
                      .select(F.lit(day).alias("batch_day"), "db", "tbl", "live_rows"))
    runs = spark.createDataFrame([(day, *table) for day in days for table in tables], "batch_day date, db string, tbl string")
    if not counts:
        return runs.withColumn("live_rows", F.lit(0).cast("long"))
    return (runs.join(reduce(DataFrame.unionByName, counts), ["batch_day", "db", "tbl"], "left")
            .withColumn("live_rows", F.coalesce("live_rows", F.lit(0).cast("long"))))


def typed_rows(rows: DataFrame, table: TableSpec, names: list[str]) -> DataFrame:
    """The named columns of one table, from replica rows."""
    own = rows.where((F.col("db") == table.db) & (F.col("tbl") == table.tbl))
    return decode_images(own.select(F.parse_json("row_json").alias("image")), table, image=F.col("image"),
                         with_errors=False, names=names).select(*names)


def order_mart(orders: DataFrame, customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per order with its customer's tier and its invoice totals."""
    paid = F.when(F.col("paid"), F.col("amount"))
    billed = invoices.where(F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("id")).agg(
        F.count("*").alias("invoices"), F.sum("amount").alias("invoiced"), F.sum(paid).alias("paid"))
    tiers = customers.select(F.col("id").alias("customer_id"), F.col("tier").alias("customer_tier"))
    money = [F.coalesce(F.col(name).cast("decimal(38,3)"), F.lit(0).cast("decimal(38,3)")).alias(name)
             for name in ("invoiced", "paid")]
    return orders.join(tiers, "customer_id", "left").join(billed, "id", "left").select(
        "id", "status", "total", "customer_tier", F.coalesce("invoices", F.lit(0).cast("long")).alias("invoices"), *money)


def order_mart_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order mart as of the feed, brought up to the following day by recomputing only the orders it affects.

    An order is affected if its own row, its customer's or one of its invoices'
    (by the old or the new order id) changed. ``refreshed`` tells whether
    any value of the order differs from the day before.
    """
    tables, root = specs(spark, tables_dir), fresh_dir(spark, "order-mart")
    columns = {("shop", "orders"): ["id", "status", "total", "customer_id"], ("shop", "customers"): ["id", "tier"],
               ("billing", "invoices"): ["order_id", "amount", "paid"]}
    used = {name: tables[name] for name in columns}

    def typed(rows: DataFrame) -> list[DataFrame]:
        return [typed_rows(rows, used[name], columns[name]) for name in columns]

    def saved(mart: DataFrame, day: int) -> DataFrame:
        mart.write.parquet(f"{root}/mart/day{day}")
        return spark.read.schema(mart.schema).parquet(f"{root}/mart/day{day}")

    merge_batch(feed(spark, tables_dir), 0, used, f"{root}/replica")
    before = saved(order_mart(*typed(live_rows(spark, f"{root}/replica", 0))), 0)

    merge_batch(read_feed(spark, table_path(tables_dir, "next_day_feed")), 1, used, f"{root}/replica")
    orders, customers, invoices = typed(live_rows(spark, f"{root}/replica", 1))
    new_orders, new_customers, new_invoices = typed(changed_rows(spark, f"{root}/replica", 0, 1))
    affected = (new_orders.select("id").union(new_invoices.select("order_id"))
                .union(orders.join(new_customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
                       .select("id")).distinct())
    billed = invoices.join(affected.withColumnRenamed("id", "order_id"), "order_id", "left_semi")
    after = order_mart(orders.join(affected, "id", "left_semi"), customers, billed)
    known = before.select("id", F.struct(*before.columns).alias("known"))
    refreshed = ~F.struct(*after.columns).eqNullSafe(F.col("known"))
    return saved(before.join(affected, "id", "left_anti").withColumn("refreshed", F.lit(False)).unionByName(
        after.join(known, "id", "left").select(*after.columns, refreshed.alias("refreshed"))), 1)


def row_history_refresh(spark: SparkSession, tables_dir: str, buckets: int = 4) -> DataFrame:
    """Every version of every row of the declared tables, kept by daily runs over the feed and the day that follows.

    ``run_day`` is the run that gave the version its present form. ``buckets``
    is for each table; see ``DEFAULT_BUCKETS`` for its choice.
    """
    tables, root = specs(spark, tables_dir), fresh_dir(spark, "row-versions")
    for number, (day, landed) in enumerate(landed_days(both_feeds(spark, tables_dir))):
        merge_day(landed, number, day, tables, root, buckets)
    return row_versions(spark, root)
