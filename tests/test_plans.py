"""Plan shape and estimate quality of the main jobs."""

import pytest

from marketlake import jobs

from .compare import duck
from .conftest import data_dir

READ_ONLY = [
    "orders_by_day", "items_by_day", "reviews_by_day", "payments_by_day", "orders_of_new_customers",
    "first_day_customers", "items_of_new_sellers", "first_day_sellers", "items_of_new_products",
    "first_day_products", "daily_products_sold", "first_seen_dates", "new_entity_counts_by_day",
    "orphan_children_report", "approx_key_cardinality", "check_primary_key", "check_composite_key",
    "check_foreign_key", "conform_types",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_udf_or_cartesian_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_projection_reaches_the_scan(spark):
    plan = _plan(jobs.first_day_sellers(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<order_id:string,order_purchase_timestamp:string>" in plan
    assert "ReadSchema: struct<order_id:string,seller_id:bigint>" in plan


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_buyer_estimates_within_five_percent(spark, scale):
    root = data_dir(scale)
    exact = dict(duck(root).execute(
        "SELECT CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE), count(DISTINCT customer_id) "
        "FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1").fetchall())
    got = {r["purchase_date"]: r["buyers_estimate"] for r in jobs.approx_distinct_buyers_by_day(spark, root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.1"])
def test_key_cardinality_within_five_percent(spark, scale):
    root = data_dir(scale)
    con = duck(root)
    for r in jobs.approx_key_cardinality(spark, root).collect():
        rows, nn, d = con.execute(
            f"SELECT count(*), count({r['column_name']}), count(DISTINCT {r['column_name']}) FROM {r['table_name']}"
        ).fetchone()
        assert (r["row_count"], r["non_null"]) == (rows, nn)
        assert abs(r["distinct_estimate"] - d) <= 0.05 * d
