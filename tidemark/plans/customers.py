"""Reports over the whole history of shop.customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.variant import field, is_integer, is_string
from tidemark.operators.documents import leaves
from tidemark.operators.overlap import shared_periods
from tidemark.operators.records import changes
from tidemark.operators.state import row_history
from tidemark.plans.common import both_feeds, table_changes
from tidemark.session import checkpoint_root


def email_periods(customers: DataFrame) -> DataFrame:
    """Periods in which several customers had the same e-mail address, in lower case; one change per position is given."""
    checkpoint_root(customers.sparkSession)
    customers = customers.select("db", "tbl", "seq", "op", "ts_ms", "before", "after").checkpoint()
    email = field(F.col("image"), "email")
    held = row_history(customers, ["id"]).select(
        F.when(is_string(email), F.lower(F.try_variant_get(email, "$", "string"))).alias("value"),
        field(F.col("image"), "id", type_="bigint").alias("holder"), F.col("valid_from").alias("since"),
        F.col("valid_to").alias("until")).where("value is not null")
    times = customers.select("seq", "ts_ms")
    return (shared_periods(held)
            .join(times.select(F.col("seq").alias("since"), F.col("ts_ms").alias("from_ms")), "since", "left")
            .join(times.select(F.col("seq").alias("until"), F.col("ts_ms").alias("to_ms")), "until", "left")
            .select(F.col("value").alias("email"), F.col("since").alias("from_seq"), F.col("until").alias("to_seq"),
                    "from_ms", "to_ms", F.col("holders").alias("customer_ids")))


def shared_email_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When customers had the same e-mail address at the same time, over the whole history."""
    return email_periods(table_changes(changes(both_feeds(spark, tables_dir)), "shop", "customers"))


def document_changes(changed: DataFrame, name: str) -> DataFrame:
    """Every single value gained, changed or lost in the image field ``name``, which holds JSON text.

    Output: seq, path (a JSON Pointer), id, old_json, new_json. A field that is
    absent or no JSON has no values.
    """
    documents = {side: F.try_parse_json(field(F.col(side), name, type_="string")) for side in ("before", "after")}
    identity = F.when(F.col("op") == "d", field(F.col("before"), "id")).otherwise(field(F.col("after"), "id"))
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"{side}_document").alias("document")) for side in documents])
    parsed = changed.select("seq", F.when(is_integer(identity), F.try_variant_get(identity, "$", "bigint")).alias("id"),
                            F.inline(F.array(F.struct(*[d.alias(f"{side}_document") for side, d in documents.items()]))))
    differ = ~F.to_json("before_document").eqNullSafe(F.to_json("after_document"))
    values = leaves(parsed.where(differ).select("seq", "id", F.inline(sides)), "document")
    old, new = (F.max(F.when(F.col("side") == side, F.to_json("leaf"))) for side in ("before", "after"))
    return (values.groupBy("seq", "id", "path").agg(old.alias("old_json"), new.alias("new_json"))
            .where(~F.col("old_json").eqNullSafe(F.col("new_json"))).select("seq", "path", "id", "old_json", "new_json"))


def preference_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every preference that a customer gained, changed or lost, as proof of consent."""
    customers = table_changes(changes(both_feeds(spark, tables_dir)), "shop", "customers")
    return document_changes(customers.where(F.col("op").isin("c", "u", "d", "r")), "prefs")
