"""Schema evolution jobs: schema-change records, versions, as-of typing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.variant import field
from tidemark.operators import schema as S
from tidemark.operators.images import image_of
from tidemark.operators.records import changes
from tidemark.plans.common import all_changes, feed, table_changes
from tidemark.session import fresh_dir

ROW_OPS = ("c", "u", "d", "r")


def schema_change_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema-change records as rows of table, position, DDL text and column list."""
    return S.schema_changes(feed(spark, tables_dir)).select("seq", "db", "tbl", "ddl", "columns", "usable")


def schema_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered schema versions per table (with columns), computed from the feed."""
    history, _ = S.schema_history(feed(spark, tables_dir))
    return history


def schema_history_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the schema history table; skipped unusable records are written beside it."""
    history, skipped = S.schema_history(feed(spark, tables_dir))
    out = fresh_dir(spark, "schema_history")
    history.write.mode("overwrite").parquet(f"{out}/history")
    skipped.write.mode("overwrite").parquet(f"{out}/skipped")
    return spark.read.parquet(f"{out}/history").select(
        "db", "tbl", "version", "valid_from", "valid_to", "ddl", "added", "dropped", "retyped")


def attach_schema_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change tagged with its table's schema version at its position."""
    ch = all_changes(spark, tables_dir).where(F.col("db").isNotNull() & F.col("tbl").isNotNull())
    tagged = S.attach_schema_version(ch.select("seq", "db", "tbl"), schema_history(spark, tables_dir))
    return tagged.select("seq", "db", "tbl", "version")


def versioned_order_typing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """shop.orders images checked against the schema version in force at each change."""
    history = schema_history(spark, tables_dir)
    ch = table_changes(all_changes(spark, tables_dir), "shop", "orders").where(F.col("op").isin(*ROW_OPS))
    img = image_of()
    base = ch.select("seq", "db", "tbl", F.when(F.schema_of_variant(field(img, "id")) == "BIGINT",
                                               field(img, "id", type_="bigint")).alias("id"),
                     S.image_field_names(img).alias("_fields"),
                     F.when(F.schema_of_variant(field(img, "coupon")) == "STRING",
                            field(img, "coupon", type_="string")).alias("_coupon"))
    tagged = S.attach_schema_version(base, history)
    versions = history.select("db", "tbl", "version",
                              F.transform("columns", lambda c: c["name"]).alias("_names"))
    joined = tagged.join(versions, ["db", "tbl", "version"], "left")
    has_version = F.col("version").isNotNull()
    fields = F.coalesce(F.col("_fields"), F.array().cast("array<string>"))
    return joined.select(
        "seq", "id", "version",
        F.when(has_version & F.array_contains("_names", "coupon"), F.col("_coupon")).alias("coupon"),
        F.when(has_version, F.array_sort(F.array_except(fields, "_names"))).alias("unexpected"),
        F.when(has_version, F.array_sort(F.array_except("_names", fields))).alias("missing"))


def under_last_version(raw: DataFrame) -> DataFrame:
    """Row changes of landed records, each image with the columns that its table has now."""
    rows = changes(raw).where(F.col("op").isin(*ROW_OPS)).select("seq", "db", "tbl", "op", image_of().alias("image"))
    return S.under_current_schema(rows, S.schema_history(raw)[0], F.col("image")).select("seq", "db", "tbl", "op", "row_json")
