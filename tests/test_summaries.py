"""Questions answered from daily sketches, against exact answers from the exports."""

import datetime as dt
from collections import defaultdict
from itertools import combinations
from math import ceil, floor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans import summaries

from .conftest import data_dir


def rows_of(scale, table):
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def quarter(day):
    return dt.date(day.year, (day.month - 1) // 3 * 3 + 1, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_buyers_of_quarters(spark, scale):
    buyers = defaultdict(set)
    for o in rows_of(scale, "shop_orders"):
        if o["order_purchase_timestamp"] and o["customer_id"] is not None:
            buyers[quarter(dt.date.fromisoformat(o["order_purchase_timestamp"][:10]))].add(o["customer_id"])
    got = {tuple(r[:2]): r[2:] for r in jobs.distinct_buyers_between_dates(spark, data_dir(scale)).collect()}
    assert got.keys() == set(combinations(sorted(buyers), 2))
    for (a, b), (n_a, n_b, both) in got.items():
        assert abs(n_a - len(buyers[a])) <= 0.05 * len(buyers[a]) and abs(n_b - len(buyers[b])) <= 0.05 * len(buyers[b])
        assert abs(both - len(buyers[a] & buyers[b])) <= 0.05 * len(buyers[a] | buyers[b])


def test_large_overlapping_ranges(spark):
    orders = spark.range(300_000).selectExpr("id % 100000 AS customer_id", "concat('2024-01-0', 1 + id div 60000, ' 10:00:00') AS order_purchase_timestamp")
    days = [dt.date(2024, 1, k) for k in range(1, 7)]
    ranges = spark.createDataFrame([(days[0], days[0]), (days[0], days[2]), (days[1], days[1]), (days[5], days[5])], "first_day date, last_day date")
    merged = summaries.buyers_in_ranges(summaries.daily_buyers(orders), ranges)
    found = {(r["first_day"], r["last_day"]): r["n"] for r in merged.select("first_day", "last_day", F.theta_sketch_estimate("buyers").alias("n")).collect()}
    assert found.keys() == {(days[0], days[0]), (days[0], days[2]), (days[1], days[1])}
    assert abs(found[days[0], days[2]] - 100_000) < 5_000
    both = {(r["buyers_a"] < 70_000, r["buyers_b"] < 70_000): r["buyers_both"] for r in summaries.compare_ranges(merged).collect()}
    assert abs(both[True, True] - 20_000) < 5_000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delivery_percentiles_are_within_the_rank_error(spark, scale):
    def read(text):
        try:
            return dt.datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    times = defaultdict(set)
    for o in rows_of(scale, "shop_orders"):
        bought, arrived = read(o["order_purchase_timestamp"]), read(o["order_delivered_customer_date"])
        if bought and arrived:
            times[o["order_id"]].add((bought, arrived))
    hours = defaultdict(list)
    for seller, order in {(i["seller_id"], i["order_id"]) for i in rows_of(scale, "order_items")}:
        for bought, arrived in times.get(order, ()):
            hours[seller, quarter(bought.date())].append((arrived - bought).total_seconds() / 3600)
    got = {tuple(r[:2]): r[2:] for r in jobs.delivery_time_percentiles(spark, data_dir(scale)).collect()}
    assert got.keys() == hours.keys()
    for key, (n, *estimates) in got.items():
        exact = sorted(hours[key])
        assert n == len(exact)
        for p, estimate in zip((0.5, 0.95), estimates, strict=True):
            low, high = max(1, floor((p - 0.02) * n - 1)), min(n, ceil((p + 0.02) * n + 1))
            assert exact[low - 1] - 1e-6 <= estimate <= exact[high - 1] + 1e-6
