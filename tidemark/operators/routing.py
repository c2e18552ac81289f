"""Selecting and routing changes: include lists, subscriptions, positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.skew import join_small

#: Subscriptions are configuration; more rows than this is not a subscription table.
MAX_SUBSCRIPTIONS = 1_000_000


def filter_captured(changes: DataFrame, databases: list[str], tables: list[str],
                    regex: bool = False) -> DataFrame:
    """Keep changes whose db is in ``databases`` and whose ``db.tbl`` is in ``tables``.

    Literal by default. With ``regex=True`` each entry is a pattern that must
    match the whole value, ignoring case. NULL db or tbl never matches.
    """
    qualified = F.concat(F.col("db"), F.lit("."), F.col("tbl"))
    if regex:
        db_ok = F.col("db").rlike("(?i)^(?:" + "|".join(f"(?:{p})" for p in databases) + r")\z")
        tbl_ok = qualified.rlike("(?i)^(?:" + "|".join(f"(?:{p})" for p in tables) + r")\z")
    else:
        db_ok = F.col("db").isin(*databases)
        tbl_ok = qualified.isin(*tables)
    return changes.where(F.coalesce(db_ok & tbl_ok, F.lit(False)))


def running_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions that are RUNNING and not removed."""
    return subscriptions.where((F.col("running_status") == "RUNNING") & F.col("deleted_at").isNull())


def stream_id(name: Column, db: Column, tbl: Column) -> Column:
    """Capture stream label: ``mysql_cdc_connector_{name}.{db}.{tbl}``."""
    return F.concat(F.lit("mysql_cdc_connector_"), name, F.lit("."), db, F.lit("."), tbl)


def topic_prefix(name: Column, db: Column, tbl: Column) -> Column:
    """Topic prefix of a capture stream: ``mysql_cdc_{name}.{db}.{tbl}``."""
    return F.concat(F.lit("mysql_cdc_"), name, F.lit("."), db, F.lit("."), tbl)


def route_changes(changes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Give each change to every running subscription on its exact (db, tbl).

    An equi-join with the subscription table, which is broadcast after its
    size is checked (it is configuration). Adds subscription_id, stream_id and
    topic_prefix.
    """
    subs = running_subscriptions(subscriptions).select(
        F.col("id").alias("subscription_id"), F.col("name").alias("_name"),
        F.col("db").alias("db"), F.col("tbl").alias("tbl"))
    routed = join_small(changes, subs, ["db", "tbl"], "inner", max_rows=MAX_SUBSCRIPTIONS)
    return (routed.withColumn("stream_id", stream_id(F.col("_name"), F.col("db"), F.col("tbl")))
            .withColumn("topic_prefix", topic_prefix(F.col("_name"), F.col("db"), F.col("tbl")))
            .drop("_name"))


def saved_position_per_table(positions: DataFrame) -> DataFrame:
    """Largest non-null saved position per (db, tbl); tables with only NULLs have none."""
    return (positions.where(F.col("seq").isNotNull()).groupBy("db", "tbl")
            .agg(F.max("seq").alias("saved_seq")))


def changes_since(changes: DataFrame, positions: DataFrame) -> DataFrame:
    """Changes past their table's saved position, and all changes of tables with none.

    Adds ``saved_seq``. The position table has one row per table, so it is small and sent to every task.
    """
    saved = (saved_position_per_table(positions)
             .withColumnRenamed("db", "_sdb").withColumnRenamed("tbl", "_stbl"))
    on = F.col("db").eqNullSafe(F.col("_sdb")) & F.col("tbl").eqNullSafe(F.col("_stbl"))
    joined = changes.join(F.broadcast(saved), on, "left").drop("_sdb", "_stbl")
    return joined.where(F.col("saved_seq").isNull() | (F.col("seq") > F.col("saved_seq")))


def latest_positions(changes: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Highest position per (db, tbl), never below a previously saved one.

    Changes with NULL db or tbl are ignored. A partial-plus-final aggregate.
    """
    mine = (changes.where(F.col("db").isNotNull() & F.col("tbl").isNotNull())
            .groupBy("db", "tbl").agg(F.max("seq").alias("seq")))
    if previous is None:
        return mine
    both = mine.unionByName(previous.select("db", "tbl", "seq"))
    return both.groupBy("db", "tbl").agg(F.max("seq").alias("seq"))
