"""Right to erasure: a change log without personal values of people whose row is gone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.records import decode_envelope, distinct_positions
from tidemark.operators.state import key_json, live_keys
from tidemark.plans.common import both_feeds, table_changes
from tidemark.session import fresh_dir

PERSONAL_FIELDS = ("email", "full_name", "birth_date", "prefs")


def without_fields(image: Column, names: tuple[str, ...]) -> Column:
    """JSON text of an image in which the named fields, where present, are null."""
    fields = F.try_variant_get(image, "$", "map<string,variant>")
    return F.to_json(F.transform_values(fields, lambda name, value: F.when(
        name.isin(*names), F.parse_json(F.lit("null"))).otherwise(value)))


def erase_gone_rows(copies: DataFrame, keys: list[str], personal: tuple[str, ...]) -> DataFrame:
    """Changes of one table, one row per position, with personal fields nulled in images of rows that are gone.

    Each image is judged by its own key; one without a complete key belongs to
    no live row. Only what is listed here is kept of a record: statement text
    and the raw message would repeat the values. Keys alone are written on the
    way, never images.
    """
    live = live_keys(copies, keys)
    rows = distinct_positions(copies.where(F.col("op").isin("c", "u", "d", "r")))
    for side in ("before", "after"):
        known = live.select(F.col("row_key").alias(f"{side}_key"), F.lit(True).alias(f"{side}_live"))
        rows = rows.withColumn(f"{side}_key", key_json(F.col(side), keys)).join(known, f"{side}_key", "left")
        rows = rows.withColumn(f"{side}_gone", F.col(side).isNotNull() & F.col(f"{side}_live").isNull())
    images = [F.when(F.col(f"{side}_gone"), without_fields(F.col(side), personal)).otherwise(F.to_json(side))
              .alias(f"{side}_json") for side in ("before", "after")]
    return rows.select("seq", "op", *images, (F.col("before_gone") | F.col("after_gone")).alias("erased"))


def erase_deleted_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer change log, rewritten so that customers who are gone leave no personal values in it."""
    customers = table_changes(decode_envelope(both_feeds(spark, tables_dir)), "shop", "customers")
    erased = erase_gone_rows(customers, ["id"], PERSONAL_FIELDS)
    path = fresh_dir(spark, "customer-log")
    erased.write.parquet(path)
    return spark.read.schema(erased.schema).parquet(path)
