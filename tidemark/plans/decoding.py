"""Typed decoding of images, and column-level comparisons of images."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.decode import epoch_millis_to_ntz
from tidemark.functions.variant import field, is_integer, json_type
from tidemark.operators.images import decode_images, image_of, with_errors_by_table
from tidemark.operators.state import key_json
from tidemark.plans.common import CHANGES_SQL, all_changes, change_copies, spec, specs, table_changes
from tidemark.sources.feed import read_table

ROW_OPS = ("c", "u", "d", "r")


def decoded_table(spark: SparkSession, tables_dir: str, db: str, tbl: str) -> DataFrame:
    """One row per change of a declared table (ops c, u, d, r): typed columns and decode_errors."""
    table = spec(spark, tables_dir, db, tbl)
    ch = table_changes(all_changes(spark, tables_dir), db, tbl).where(F.col("op").isin(*ROW_OPS))
    typed = decode_images(ch, table)
    return typed.select("seq", "op", *[c.name for c in table.columns], "decode_errors")


def decode_order_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """shop.orders images as typed columns with exact decimals and times."""
    return decoded_table(spark, tables_dir, "shop", "orders")


def decode_customer_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """shop.customers images as typed columns; impossible dates and wrong types are flagged."""
    return decoded_table(spark, tables_dir, "shop", "customers")


def decode_stock_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """erp.stock images as typed columns; fractional or textual quantities are rejected."""
    return decoded_table(spark, tables_dir, "erp", "stock")


def decode_invoice_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """billing.invoices images (payload-wrapped) with every digit of amounts and raw bytes."""
    return decoded_table(spark, tables_dir, "billing", "invoices")


def decode_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared table and column: changes whose value failed to convert, and an example."""
    table_specs = specs(spark, tables_dir)
    copies = change_copies(spark, tables_dir).where(F.col("op").isin(*ROW_OPS))
    checked = with_errors_by_table(copies.select("db", "tbl", "seq", "op", "before", "after"), table_specs)
    errs = checked.select("db", "tbl", "seq", F.explode("decode_errors").alias("column_name"))
    return errs.groupBy("db", "tbl", "column_name").agg(
        F.count_distinct("seq").alias("failures"), F.min("seq").alias("example_seq"))


def _field_names(image: Column) -> Column:
    return F.coalesce(F.map_keys(F.try_variant_get(image, "$", "map<string,variant>")),
                      F.array().cast("array<string>"))


def image_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields seen in images against declared columns, to catch schema drift."""
    declared = (read_table(spark, tables_dir, "image_columns")
                .select("db", "tbl", F.col("column_name").alias("field")).distinct()
                .withColumn("declared", F.lit(True)))
    tables = declared.select("db", "tbl").distinct()
    copies = change_copies(spark, tables_dir).join(tables, ["db", "tbl"], "left_semi")
    seen_fields = F.array_union(_field_names(F.col("before")), _field_names(F.col("after")))
    seen = (copies.select("db", "tbl", "seq", F.explode(seen_fields).alias("field"))
            .groupBy("db", "tbl", "field").agg(F.count_distinct("seq").alias("changes")))
    both = declared.join(seen, ["db", "tbl", "field"], "full")
    return both.select("db", "tbl", "field", F.coalesce("declared", F.lit(False)).alias("declared"),
                       F.coalesce("changes", F.lit(0).cast("bigint")).alias("changes"))


def normalize_order_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time from the capture timestamp, and order creation time moved from its zone to UTC."""
    table = spec(spark, tables_dir, "shop", "orders")
    zone = table.column("created_at").source_tz or "UTC"
    ch = table_changes(all_changes(spark, tables_dir), "shop", "orders").where(F.col("op").isin(*ROW_OPS))
    img = image_of()
    created = field(img, "created_at")
    numeric = F.coalesce((json_type(created) == "BIGINT") | (json_type(created) == "DOUBLE")
                         | json_type(created).startswith("DECIMAL("), F.lit(False))
    local = epoch_millis_to_ntz(F.try_variant_get(created, "$", "bigint"))
    id_value = F.when(is_integer(field(img, "id")), field(img, "id", type_="bigint"))
    return ch.where(numeric).select(
        "seq", id_value.alias("id"), F.timestamp_millis("ts_ms").alias("event_time"),
        local.alias("created_at_local"), F.to_utc_timestamp(local, zone).alias("created_at_utc"))


def changed_fields(before: Column, after: Column) -> Column:
    """Array of (column_name, old_json, new_json) for fields whose JSON value differs.

    An absent field equals JSON null; values compare as canonical JSON text.
    """
    b = F.try_variant_get(before, "$", "map<string,variant>")
    a = F.try_variant_get(after, "$", "map<string,variant>")
    names = F.array_sort(F.array_union(_field_names(before), _field_names(after)))

    def as_text(m: Column, k: Column) -> Column:
        return F.coalesce(F.to_json(F.element_at(m, k)), F.lit("null"))

    pairs = F.transform(names, lambda k: F.struct(k.alias("column_name"), as_text(b, k).alias("old_json"),
                                                  as_text(a, k).alias("new_json")))
    return F.filter(pairs, lambda p: p["old_json"] != p["new_json"])


def diff_order_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each shop.orders update, one row per column whose value changed."""
    ch = table_changes(all_changes(spark, tables_dir), "shop", "orders").where(F.col("op") == "u")
    id_value = F.when(is_integer(field(F.col("after"), "id")), field(F.col("after"), "id", type_="bigint"))
    return (ch.select("seq", id_value.alias("id"), F.inline(changed_fields(F.col("before"), F.col("after"))))
            .select("seq", "column_name", "id", "old_json", "new_json"))


def column_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each column of each table changes in updates."""
    copies = change_copies(spark, tables_dir).where(
        (F.col("op") == "u") & F.col("db").isNotNull() & F.col("tbl").isNotNull())
    diffs = copies.select("db", "tbl", "seq", F.inline(changed_fields(F.col("before"), F.col("after"))))
    return diffs.groupBy("db", "tbl", "column_name").agg(F.count_distinct("seq").alias("changes"))


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order status moves: updates whose status text changes, by old and new value."""
    copies = table_changes(change_copies(spark, tables_dir), "shop", "orders").where(F.col("op") == "u")

    def status(img: Column) -> Column:
        v = field(img, "status")
        return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))

    moves = copies.select("seq", status(F.col("before")).alias("old_status"),
                          status(F.col("after")).alias("new_status"))
    moves = moves.where(~F.col("old_status").eqNullSafe(F.col("new_status")))
    return moves.groupBy("old_status", "new_status").agg(F.count_distinct("seq").alias("transitions"))


def key_by_table(table_specs, image: Column) -> Column:
    """Row key JSON of an image for every declared table with a key, in one CASE expression."""
    expr = None
    for (db, tbl), t in sorted(table_specs.items()):
        if not t.keys:
            continue
        cond = (F.col("db") == db) & (F.col("tbl") == tbl)
        k = key_json(image, t.keys)
        expr = F.when(cond, k) if expr is None else expr.when(cond, k)
    return expr if expr is not None else F.lit(None).cast("string")


def key_change_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates that change a row's primary key (a delete of the old key plus an insert)."""
    table_specs = specs(spark, tables_dir)
    ch = all_changes(spark, tables_dir).where(F.col("op") == "u")
    keyed = ch.select("seq", "db", "tbl", key_by_table(table_specs, F.col("before")).alias("old_key"),
                      key_by_table(table_specs, F.col("after")).alias("new_key"))
    return keyed.where(F.col("old_key").isNotNull() & F.col("new_key").isNotNull()
                       & (F.col("old_key") != F.col("new_key")))


#: Reference SQL: status moves in order updates.
STATUS_TRANSITION_COUNTS_SQL = CHANGES_SQL + """
, u AS (SELECT CASE WHEN json_type(before, '$.status') = 'VARCHAR' THEN json_extract_string(before, '$.status') END AS old_status,
               CASE WHEN json_type(after, '$.status') = 'VARCHAR' THEN json_extract_string(after, '$.status') END AS new_status
        FROM pos WHERE db = 'shop' AND tbl = 'orders' AND op = 'u')
SELECT old_status, new_status, count(*) AS transitions FROM u
WHERE old_status IS DISTINCT FROM new_status GROUP BY ALL
"""
