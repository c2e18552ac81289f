"""Current-state replicas rebuilt from the change feed, and reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.images import TableSpec, decode_images
from tidemark.operators.state import latest_state
from tidemark.plans.common import CHANGES_SQL, change_copies, spec, table_changes


def typed_live_table(changes: DataFrame, table: TableSpec, as_of: int | None = None) -> DataFrame:
    """Live rows of one table, typed by its declared schema: keys, seq, other columns."""
    state = latest_state(table_changes(changes, table.db, table.tbl), table.keys, as_of=as_of)
    typed = decode_images(state, table, image=F.col("image"), with_errors=False)
    others = [c.name for c in table.columns if c.name not in table.keys]
    return typed.select(*table.keys, "seq", *others)


def live_table(spark: SparkSession, tables_dir: str, db: str, tbl: str) -> DataFrame:
    return typed_live_table(change_copies(spark, tables_dir), spec(spark, tables_dir, db, tbl))


def live_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contents of shop.orders rebuilt from its snapshot records and changes."""
    return live_table(spark, tables_dir, "shop", "orders")


def live_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contents of shop.customers."""
    return live_table(spark, tables_dir, "shop", "customers")


def live_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contents of erp.stock, keyed by (sku, warehouse); moved rows follow their key."""
    return live_table(spark, tables_dir, "erp", "stock")


def live_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contents of billing.invoices (payload-wrapped records)."""
    return live_table(spark, tables_dir, "billing", "invoices")


def live_cart_tmp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contents of shop.cart_tmp; truncates remove every earlier row."""
    return live_table(spark, tables_dir, "shop", "cart_tmp").select("id", "seq", "session")


def orders_status_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live orders and their total value per status (exact text; NULL is its own group)."""
    live = live_orders(spark, tables_dir)
    return live.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum((F.col("total") * 100).cast("bigint")), F.lit(0).cast("bigint")).alias("total_cents"),
        F.count_if(F.col("total").isNull()).alias("null_totals"))


def customer_order_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per live customer, the number and total value of their live orders."""
    copies = change_copies(spark, tables_dir)
    customers = typed_live_table(copies, spec(spark, tables_dir, "shop", "customers"))
    orders = typed_live_table(copies, spec(spark, tables_dir, "shop", "orders"))
    per_customer = orders.groupBy(F.col("customer_id").alias("id")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("total_sum"))
    joined = customers.select("id", "tier").join(per_customer, "id", "left")
    return joined.select(
        F.col("id").alias("customer_id"), "tier",
        F.coalesce(F.col("orders"), F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce(F.col("total_sum"), F.lit(0)).cast("decimal(22,2)").alias("total_sum"))


def stock_by_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live stock per warehouse: rows, summed quantity and rows with unreadable quantity."""
    live = live_stock(spark, tables_dir)
    return live.groupBy("warehouse").agg(
        F.count(F.lit(1)).alias("skus"),
        F.coalesce(F.sum("qty"), F.lit(0).cast("bigint")).alias("qty_sum"),
        F.count_if(F.col("qty").isNull()).alias("bad_qty"))


def orphan_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live invoices whose order is not a live order (or that name no order)."""
    copies = change_copies(spark, tables_dir)
    invoices = typed_live_table(copies, spec(spark, tables_dir, "billing", "invoices"))
    orders = typed_live_table(copies, spec(spark, tables_dir, "shop", "orders")).select(
        F.col("id").alias("order_id"))
    return invoices.select("id", "order_id").join(orders, "order_id", "left_anti").select("id", "order_id")


def live_state_sql(db: str, tbl: str, key_sql: str) -> str:
    """Reference SQL (DuckDB) for the live rows of one table: ``live`` has row_key, seq and img.

    ``key_sql`` renders the key of JSON image ``x`` as text, NULL when incomplete.
    """

    def key_of(img: str) -> str:
        return key_sql.replace("(x,", f"({img},")
    return CHANGES_SQL + f"""
, t AS (SELECT * FROM pos WHERE db = '{db}' AND tbl = '{tbl}'),
ent AS (
  SELECT {key_of("CASE WHEN op = 'd' THEN before ELSE after END")} AS row_key, seq, op,
         CASE WHEN op <> 'd' THEN after END AS img FROM t WHERE op <> 't'
  UNION ALL
  SELECT {key_of("before")}, seq, 'd', NULL FROM t
  WHERE op = 'u' AND {key_of("before")} IS NOT NULL
    AND {key_of("before")} IS DISTINCT FROM {key_of("after")}
),
top AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY seq DESC) AS rn FROM ent WHERE row_key IS NOT NULL)
  WHERE rn = 1),
live AS (SELECT * FROM top WHERE op <> 'd'
         AND seq > coalesce((SELECT max(seq) FROM t WHERE op = 't'), -9223372036854775808))
"""


def _json_int(path: str) -> str:
    return (f"CASE WHEN json_type(img, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract(img, '{path}') AS BIGINT) END")


def _json_str(path: str) -> str:
    return f"CASE WHEN json_type(img, '{path}') = 'VARCHAR' THEN json_extract_string(img, '{path}') END"


_ID_KEY = "CASE WHEN coalesce(json_type(x, '$.id'), 'NULL') <> 'NULL' THEN '{\"id\":' || CAST(json_extract(x, '$.id') AS VARCHAR) || '}' END"
_STOCK_KEY = ("CASE WHEN coalesce(json_type(x, '$.sku'), 'NULL') <> 'NULL' AND coalesce(json_type(x, '$.warehouse'), 'NULL') <> 'NULL' "
              "THEN '{\"sku\":' || CAST(json_extract(x, '$.sku') AS VARCHAR) || ',\"warehouse\":' "
              "|| CAST(json_extract(x, '$.warehouse') AS VARCHAR) || '}' END")
_TOTAL = ("CASE WHEN json_type(img, '$.total') = 'VARCHAR' THEN (SELECT "
          "CAST((CAST('0x' || h AS HUGEINT) - CASE WHEN left(h, 1) IN ('8','9','A','B','C','D','E','F') "
          "THEN CAST(1 AS HUGEINT) << (4 * length(h)) ELSE 0 END) AS DECIMAL(38,0)) / 100 "
          "FROM (SELECT hex(try(from_base64(json_extract_string(img, '$.total')))) AS h) WHERE length(h) > 0) END")

#: Reference SQL: live orders per status.
ORDERS_STATUS_TOTALS_SQL = live_state_sql("shop", "orders", _ID_KEY) + f"""
, typed AS (SELECT {_json_str('$.status')} AS status, {_TOTAL} AS total FROM live)
SELECT status, count(*) AS orders, coalesce(CAST(sum(total * 100) AS BIGINT), 0) AS total_cents,
       count(*) FILTER (total IS NULL) AS null_totals
FROM typed GROUP BY status
"""

#: Reference SQL: live cart rows after truncates.
LIVE_CART_TMP_SQL = live_state_sql("shop", "cart_tmp", _ID_KEY) + f"""
SELECT {_json_int('$.id')} AS id, seq, {_json_str('$.session')} AS session FROM live
"""

#: Reference SQL: live stock per warehouse.
STOCK_BY_WAREHOUSE_SQL = live_state_sql("erp", "stock", _STOCK_KEY) + f"""
, typed AS (SELECT {_json_str('$.warehouse')} AS warehouse, {_json_int('$.qty')} AS qty FROM live)
SELECT warehouse, count(*) AS skus, coalesce(sum(qty), 0) AS qty_sum, count(*) FILTER (qty IS NULL) AS bad_qty
FROM typed GROUP BY warehouse
"""
