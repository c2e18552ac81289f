"""Histories, point-in-time states, net changes, merges and snapshot hand-over for shop.orders and friends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.variant import field, is_integer
from tidemark.operators.images import decode_images
from tidemark.operators.routing import saved_position_per_table
from tidemark.operators.skew import max_before_in_key
from tidemark.operators.state import (keyed_entries, latest_per_key, latest_state, net_changes,
                                      row_history)
from tidemark.plans.common import CHANGES_SQL, all_changes, change_copies, snap_seq, spec, specs, table_changes
from tidemark.plans.replicas import typed_live_table
from tidemark.session import fresh_dir
from tidemark.sources.feed import read_table

ROW_OPS = ("c", "u", "d", "r")
ORDER_COLUMNS = ["id", "customer_id", "status", "total", "currency", "created_at", "updated_at", "note", "coupon"]


def _int_field(img: Column, name: str) -> Column:
    v = field(img, name)
    return F.when(is_integer(v), F.try_variant_get(v, "$", "bigint"))


def _typed(df: DataFrame, img: Column, table, names: list[str]) -> DataFrame:
    """Add typed columns ``names`` decoded from ``img`` by the table's declared schema."""
    return decode_images(df, table, image=img, with_errors=False, names=names)


def order_row_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of shop.orders: every row version with its position range."""
    table = spec(spark, tables_dir, "shop", "orders")
    hist = row_history(table_changes(all_changes(spark, tables_dir), "shop", "orders"), table.keys)
    hist = _typed(hist, F.col("image"), table, ["status", "total"])
    return hist.select(_int_field(F.col("image"), "id").alias("id"), "valid_from", "valid_to", "is_current", "op",
                       "status", "total")


def stock_row_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of erp.stock quantities; the hot row is split into position ranges."""
    table = spec(spark, tables_dir, "erp", "stock")
    hist = row_history(table_changes(all_changes(spark, tables_dir), "erp", "stock"), table.keys)
    hist = _typed(hist, F.col("image"), table, ["sku", "warehouse", "qty"])
    return hist.select("sku", "warehouse", "valid_from", "valid_to", "is_current", "qty")


def order_net_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """shop.orders changes after the snapshot export collapsed to one net change per key."""
    p = snap_seq(spark, tables_dir)
    ch = table_changes(all_changes(spark, tables_dir), "shop", "orders").where(F.col("seq") > p)
    net = net_changes(ch, ["id"])
    key = F.try_parse_json(F.col("row_key"))
    return net.select(_int_field(key, "id").alias("id"), "net_op", "first_seq", "last_seq",
                      F.to_json("before").alias("before_json"), F.to_json("after").alias("after_json"))


def saved_position(spark: SparkSession, tables_dir: str, db: str, tbl: str) -> int | None:
    """The saved position of one table: a single parameter read from the position table."""
    saved = saved_position_per_table(read_table(spark, tables_dir, "saved_positions"))
    row = saved.where((F.col("db") == db) & (F.col("tbl") == tbl)).first()
    return None if row is None else row["saved_seq"]


def orders_as_of_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """shop.orders as it stood at the position the last incremental run saved."""
    p = saved_position(spark, tables_dir, "shop", "orders")
    ch = table_changes(change_copies(spark, tables_dir), "shop", "orders")
    state = latest_state(ch, ["id"], as_of=p if p is not None else F.lit(None).cast("bigint"))
    return state.select(_int_field(F.try_parse_json("row_key"), "id").alias("id"), "seq", "op",
                        F.when(F.schema_of_variant(field(F.col("image"), "status")) == "STRING",
                               field(F.col("image"), "status", type_="string")).alias("status"))


def order_customer_tier_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each new order, the tier its customer had at the order's position.

    An as-of join: customer versions (type-2 history) and orders are
    interleaved by position per customer; each order takes the latest version
    opened at or before it, which must still be open at its position.
    """
    ch = all_changes(spark, tables_dir)
    customers = spec(spark, tables_dir, "shop", "customers")
    hist = _typed(row_history(table_changes(ch, "shop", "customers"), customers.keys), F.col("image"),
                  customers, ["tier"])
    versions = hist.select(_int_field(F.try_parse_json("row_key"), "id").alias("customer_id"),
                           F.col("valid_from").alias("seq"),
                           F.struct(F.col("valid_from").alias("from"), F.col("valid_to").alias("to"),
                                    F.col("tier")).alias("_ver"),
                           F.lit(True).alias("_is_version"))
    orders = (table_changes(ch, "shop", "orders").where(F.col("op") == "c")
              .select(_int_field(F.col("after"), "customer_id").alias("customer_id"), "seq",
                      F.lit(None).cast(versions.schema["_ver"].dataType).alias("_ver"),
                      F.lit(False).alias("_is_version"),
                      _int_field(F.col("after"), "id").alias("order_id")))
    both = orders.unionByName(versions, allowMissingColumns=True)
    both = both.withColumn("_ord", F.col("seq") * 2 + F.when(F.col("_is_version"), 0).otherwise(1))
    scanned = max_before_in_key(both, ["customer_id"], "_ord", "_ver", "_v")
    v = F.col("_v")
    open_at = v.isNotNull() & (v["to"].isNull() | (F.col("seq") < v["to"]))
    return (scanned.where(~F.col("_is_version"))
            .select("seq", "order_id", "customer_id", F.when(open_at, v["tier"]).alias("tier")))


def stock_hourly_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing quantity of every stock row at the end of each UTC hour in which it changed."""
    table = spec(spark, tables_dir, "erp", "stock")
    ch = (table_changes(change_copies(spark, tables_dir), "erp", "stock")
          .where(F.col("op").isin(*ROW_OPS) & F.col("ts_ms").isNotNull()))
    img = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    rows = _typed(ch, img, table, ["sku", "warehouse"])
    rows = rows.select("seq", "op", "landed_at", "topic", "kafka_partition", "log_offset", "sku", "warehouse",
                     F.timestamp_seconds(F.floor(F.col("ts_ms") / 3_600_000) * 3600).alias("hour"),
                     F.when(F.col("op") != "d", _int_field(F.col("after"), "qty")).alias("close_qty"))
    top = latest_per_key(rows, ["sku", "warehouse", "hour"])
    return top.select("sku", "warehouse", "hour", F.col("seq").alias("close_seq"), "close_qty",
                      (F.col("op") == "d").alias("deleted"))


def compact_log(copies: DataFrame, table_specs) -> DataFrame:
    """Last change per (db, tbl, row key) of every declared table, deletes kept as markers."""
    from tidemark.plans.decoding import key_by_table

    declared = [(db, tbl) for (db, tbl), t in table_specs.items() if t.keys]
    in_scope = F.lit(False)
    for db, tbl in declared:
        in_scope = in_scope | ((F.col("db") == db) & (F.col("tbl") == tbl))
    sub = copies.where(in_scope & F.col("op").isin(*ROW_OPS))
    entries = keyed_entries(sub, lambda img: key_by_table(table_specs, img),
                            carry=["landed_at", "topic", "kafka_partition", "log_offset"])
    return latest_per_key(entries, ["db", "tbl", "row_key"]).select("db", "tbl", "row_key", "seq", "op")


def change_log_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log of every declared table compacted to the last change per row key."""
    return compact_log(change_copies(spark, tables_dir), specs(spark, tables_dir))


def purge_delete_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A compacted log without delete markers at or below a position every consumer has passed."""
    p = snap_seq(spark, tables_dir)
    compacted = change_log_compaction(spark, tables_dir)
    return compacted.where(~((F.col("op") == "d") & (F.col("seq") <= p)))


def snapshot_changes(snapshot: DataFrame, db: str, tbl: str, columns: list[str]) -> DataFrame:
    """Snapshot rows as ``r`` changes stamped with the export's start position ``snap_seq``."""
    return snapshot.select(F.lit(db).alias("db"), F.lit(tbl).alias("tbl"), F.lit("r").alias("op"),
                           F.col("snap_seq").alias("seq"), *columns)


def snapshot_orders_as_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported order table as snapshot change records."""
    return snapshot_changes(read_table(spark, tables_dir, "order_snapshot"), "shop", "orders", ORDER_COLUMNS)


def bootstrap_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot records for shop.orders plus every change after the export's start position."""
    snap = read_table(spark, tables_dir, "order_snapshot")
    p = snap_seq(spark, tables_dir)
    snap_rows = snap.select(F.lit("snapshot").alias("source"), "id", F.col("snap_seq").alias("seq"),
                            F.lit("r").alias("op"))
    ch = table_changes(all_changes(spark, tables_dir), "shop", "orders").where(F.col("seq") > p)
    img = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    feed_rows = ch.select(F.lit("feed").alias("source"), _int_field(img, "id").alias("id"), "seq", "op")
    return snap_rows.unionByName(feed_rows)


def _typed_entries(changes: DataFrame, table) -> DataFrame:
    """Keyed entries of one table with the after image decoded to typed columns."""
    entries = keyed_entries(changes, table.keys)
    return decode_images(entries, table, image=F.col("image"), with_errors=False).drop("image")


def bootstrap_replica(snapshot: DataFrame, changes: DataFrame, table, columns: list[str]) -> DataFrame:
    """Seed a replica from a snapshot at ``snap_seq`` and apply every later change.

    The snapshot rows enter as inserts at their ``snap_seq``; per key the
    highest position wins, truncates remove lower positions, deletes end rows.
    """
    from tidemark.operators.state import apply_truncations, truncations

    start = snapshot.agg(F.max("snap_seq")).first()[0]
    later = changes.where(F.col("seq") > start)
    entries = _typed_entries(later, table).select("db", "tbl", "row_key", "seq", "op", *columns)
    seed = snapshot.select(F.lit(table.db).alias("db"), F.lit(table.tbl).alias("tbl"),
                           F.to_json(F.struct(*[F.col(k) for k in table.keys])).alias("row_key"),
                           F.col("snap_seq").alias("seq"), F.lit("r").alias("op"), *columns)
    state = latest_per_key(seed.unionByName(entries), ["db", "tbl", "row_key"])
    state = apply_truncations(state, truncations(later))
    return state.where(F.col("op") != "d")


def bootstrap_order_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed the shop.orders replica from the export and apply every later change.

    Writes the replica and its start position under a fresh folder and
    returns the written replica.
    """
    table = spec(spark, tables_dir, "shop", "orders")
    snap = read_table(spark, tables_dir, "order_snapshot")
    ch = table_changes(all_changes(spark, tables_dir), "shop", "orders")
    replica = bootstrap_replica(snap, ch, table, ORDER_COLUMNS)
    out = fresh_dir(spark, "bootstrap")
    replica.select(*ORDER_COLUMNS, "seq").write.mode("overwrite").parquet(f"{out}/replica")
    snap.agg(F.max("snap_seq").alias("start_seq")).write.mode("overwrite").parquet(f"{out}/start_position")
    return spark.read.parquet(f"{out}/replica").select(*ORDER_COLUMNS)


def snapshot_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the exported order table and the feed's state at the export's start."""
    table = spec(spark, tables_dir, "shop", "orders")
    p = snap_seq(spark, tables_dir)
    state = typed_live_table(change_copies(spark, tables_dir), table, as_of=p)
    compare = [c for c in ORDER_COLUMNS if c != "id"]
    fed = state.select("id", *[F.col(c).alias(f"_f_{c}") for c in compare], F.lit(True).alias("_in_feed"))
    snap = read_table(spark, tables_dir, "order_snapshot").select(
        "id", *[F.col(c).alias(f"_s_{c}") for c in compare], F.lit(True).alias("_in_export"))
    both = fed.join(snap, "id", "full")
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(f"_f_{c}").eqNullSafe(F.col(f"_s_{c}"))
    kind = (F.when(F.col("_in_export").isNull(), F.lit("missing"))
            .when(F.col("_in_feed").isNull(), F.lit("extra"))
            .when(differs, F.lit("changed")))
    return both.select("id", kind.alias("kind")).where(F.col("kind").isNotNull())


def apply_changes(base: DataFrame, entries: DataFrame) -> DataFrame:
    """Merge keyed entries into a replica: per key the highest position wins, deletes stay as markers.

    Both inputs have (row_key, seq, op, ...). A sort-merge style top-1 per key
    over the union; applying a batch in parts, in any order, gives the same rows.
    """
    return latest_per_key(base.unionByName(entries, allowMissingColumns=True), ["row_key"])


def apply_changes_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the post-export shop.orders changes into the exported replica; writes the result."""
    snap = read_table(spark, tables_dir, "order_snapshot")
    p = snap_seq(spark, tables_dir)
    base = snap.select(F.to_json(F.struct("id")).alias("row_key"), "id", F.col("snap_seq").alias("seq"),
                       F.lit("r").alias("op"), "status")
    ch = table_changes(all_changes(spark, tables_dir), "shop", "orders").where(F.col("seq") > p)
    entries = keyed_entries(ch, ["id"]).select(
        "row_key", _int_field(F.try_parse_json("row_key"), "id").alias("id"), "seq", "op",
        F.when(F.schema_of_variant(field(F.col("image"), "status")) == "STRING",
               field(F.col("image"), "status", type_="string")).alias("status"))
    merged = apply_changes(base, entries).select(
        "id", "seq", (F.col("op") == "d").alias("deleted"),
        F.when(F.col("op") != "d", F.col("status")).alias("status"))
    out = f"{fresh_dir(spark, 'merge')}/replica"
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)




def snapshot_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported order table emitted as snapshot change records with key and JSON image.

    The same function takes a JDBC read (see ``read_jdbc_partitioned``): the
    snapshot step does not depend on where the rows come from.
    """
    from tidemark.sources.snapshot import snapshot_table

    snap = read_table(spark, tables_dir, "order_snapshot")
    records = snapshot_table(snap.select(*ORDER_COLUMNS, "snap_seq"), "shop", "orders", "snap_seq",
                             key_columns=["id"])
    return records.select("db", "tbl", "op", "seq", "row_key", F.to_json("after").alias("after_json"))


#: Reference SQL: shop.orders at the saved position (highest change per key, then deletes dropped).
ORDERS_AS_OF_POSITION_SQL = CHANGES_SQL + """
, p AS (SELECT max(seq) AS p FROM saved_positions WHERE db = 'shop' AND tbl = 'orders'),
t AS (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS img FROM pos
      WHERE db = 'shop' AND tbl = 'orders' AND seq <= (SELECT p FROM p) AND op <> 't'),
k AS (SELECT *, CASE WHEN json_type(img, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(img, '$.id') AS BIGINT) END AS id,
             row_number() OVER (PARTITION BY CAST(json_extract(img, '$.id') AS VARCHAR) ORDER BY seq DESC) AS rn
      FROM t WHERE coalesce(json_type(img, '$.id'), 'NULL') <> 'NULL')
SELECT id, seq, op, CASE WHEN json_type(after, '$.status') = 'VARCHAR' THEN json_extract_string(after, '$.status') END AS status
FROM k WHERE rn = 1 AND op <> 'd'
"""
