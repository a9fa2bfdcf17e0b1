"""The daily datasets on the hand-built marketplace, day by day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.operators import slicing as S
from marketlake.plans import daily as D

from . import golden


def by_day(dataset, df):
    out = {}
    for r in df.collect():
        out.setdefault(r["purchase_date"].isoformat(), []).append(golden.ident(dataset, r))
    return {k: sorted(v) for k, v in out.items()}


@pytest.fixture(scope="module")
def src(spark):
    return golden.sources(spark)[0]


@pytest.mark.parametrize("dataset", D.DAILY_DATASETS)
def test_backfill_plan_matches_golden(spark, src, dataset):
    got = by_day(dataset, D.build_daily_datasets(src)[dataset])
    want = {d: sorted(v) for d, v in golden.EXPECTED[dataset].items() if v}
    assert got == want


def test_orders_of_new_customers_keep_null_keys(src):
    got = sorted(r["order_id"] for r in D.orders_of_new_customers(src["shop_orders"]).collect())
    assert got == ["o1", "o2", "o3", "o6", "o8", "o9"]


def test_repeated_order_row_doubles_its_children(spark, src):
    doubled = dict(src)
    doubled["shop_orders"] = src["shop_orders"].unionByName(src["shop_orders"].where(F.col("order_id") == "o3"))
    ds = D.build_daily_datasets(doubled)
    day2 = {n: by_day(n, ds[n]).get("2020-01-02", []) for n in D.DAILY_DATASETS}
    assert day2["order-items"] == ["o3/1", "o3/1", "o4/1"]
    assert day2["order-payments"] == ["o3/1", "o3/1"]
    assert day2["customers"] == ["c2", "c2"]
    assert day2["sellers"] == ["s2", "s2"]


def test_invalid_timestamp_fails(spark):
    bad = golden.ORDERS + [("o10", "c3", "2020-02-30 00:00:00")]
    src = golden.sources(spark, bad)[0]
    with pytest.raises(D.UnparsableTimestampError):
        D.assert_purchase_times_parse(src["shop_orders"])
    with pytest.raises(Exception):
        S.dated_orders(src["shop_orders"]).collect()


def test_history_laws(src):
    orders = src["shop_orders"]
    d = dt.date(2020, 1, 2)
    before = sorted(r["order_id"] for r in S.orders_before_day(orders, d).collect())
    on = sorted(r["order_id"] for r in S.orders_on_day(orders, d).collect())
    through = sorted(r["order_id"] for r in S.orders_through_day(orders, d).collect())
    assert before == ["o1", "o2"]
    assert on == ["o3", "o4", "o8"]
    assert through == sorted(before + on)
    hist = sorted(f"{r['order_id']}/{r['order_item_id']}" for r in S.history_items(src["order_items"], orders, d).collect())
    assert hist == ["o1/1", "o1/2", "o2/1"]


def test_distinct_order_days_sorted_null_first(src):
    days = [r[0] for r in S.distinct_order_days(src["shop_orders"]).collect()]
    assert days == [None, dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 2, 29)]


def test_single_day_form_agrees_with_set_form(src):
    """The anti-join of one day against its history equals the first-seen plan's day slice."""
    items = D.child_by_day(src["shop_orders"], src["order_items"])
    whole = by_day("order-items", S.first_seen_rows(items, "seller_id"))
    for day in (dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 2, 29)):
        today = items.where(F.col("purchase_date") == F.lit(day))
        history = items.where(F.col("purchase_date") < F.lit(day))
        one = by_day("order-items", S.first_seen_rows_before(today, history, "seller_id"))
        assert one.get(day.isoformat(), []) == whole.get(day.isoformat(), [])
