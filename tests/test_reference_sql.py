"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from tests.support import assert_same, data_dir, duck
from tidemark.plans import  decoding, history, replicas


REPLICA_CASES = [
    (replicas.orders_status_totals, replicas.ORDERS_STATUS_TOTALS_SQL),
    (replicas.live_cart_tmp, replicas.LIVE_CART_TMP_SQL),
    (replicas.stock_by_warehouse, replicas.STOCK_BY_WAREHOUSE_SQL),
    (decoding.status_transition_counts, decoding.STATUS_TRANSITION_COUNTS_SQL),
    (history.orders_as_of_position, history.ORDERS_AS_OF_POSITION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", REPLICA_CASES, ids=[c[0].__name__ for c in REPLICA_CASES])
def test_replicas_match_reference_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    assert_same(job(spark, tables), duck(tables), sql)


def test_moved_stock_rows_at_larger_scale(spark):
    """sf0.1 has updates that move stock rows between warehouses; sf0.01 has none."""
    tables = data_dir("sf0.1")
    assert_same(replicas.stock_by_warehouse(spark, tables), duck(tables), replicas.STOCK_BY_WAREHOUSE_SQL)
