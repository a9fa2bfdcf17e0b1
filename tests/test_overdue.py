"""Overdue orders over several micro-batches; the orders are made up for the test."""

import datetime as dt

import pytest

from marketlake import jobs
from marketlake.streaming.overdue import OverdueOrders
from marketlake.streaming.sources import MAX_FILES_CONF

COLUMNS = "order_id string, customer_id long, order_purchase_timestamp string, order_estimated_delivery_date string, order_delivered_customer_date string"
DAYS = [
    # o1 is due on the 5th, but the clock stands at the 2nd.
    [("o1", "02", "05", None), ("o2", "01", "20", None), ("o0", "01", None, None)],
    # The clock moves to the 10th, past o1; o3 is delivered and o4 has a date that does not exist.
    [("o3", "10", "30", "12"), ("o4", "03", "04", "99")],
    # o1 arrives after all, and an older row of o2 names an earlier day.
    [("o1", "02", "05", "09"), ("o2", "01", "04", None)],
    # Another row moves o4 to a later day, which has not passed.
    [("o4", "03", "15", None), ("o4", "03", "15", None)],
    # All that is left is overdue on the 25th.
    [("o5", "25", "25", None)],
]
REPORTS = {("o1", 5, True, 1), ("o4", 4, True, 1), ("o1", 5, False, 2), ("o4", 4, False, 3), ("o4", 15, True, 4), ("o2", 20, True, 4)}


@pytest.fixture()
def arriving(spark, tmp_path):
    spark.conf.set(MAX_FILES_CONF, "1")
    lake = spark.conf.get("marketlake.lake.root")
    spark.conf.set("marketlake.lake.root", str(tmp_path / "lake"))

    def arrive(rows):
        time = lambda day: day and f"2024-01-{day} 10:00:00"
        rows = [(o, 1, *map(time, days)) for o, *days in rows]
        spark.createDataFrame(rows, COLUMNS).coalesce(1).write.mode("append").parquet(str(tmp_path / "shop_orders.parquet"))

    yield arrive
    spark.conf.unset(MAX_FILES_CONF)
    spark.conf.set("marketlake.lake.root", lake)


def test_orders_are_reported_once_and_withdrawn(spark, tmp_path, arriving):
    for rows in DAYS:
        arriving(rows)
        # Each run is a restart that finds one more file.
        result = jobs.stream_overdue_orders(spark, str(tmp_path))
    assert {tuple(r) for r in result.collect()} == {("o4", dt.date(2024, 1, 15), 10), ("o2", dt.date(2024, 1, 20), 5)}
    root, _ = jobs._stream_dirs(spark, str(tmp_path), "overdue_orders")
    handler = OverdueOrders(spark, root)
    reports = lambda: sorted((r["order_id"], r["day"].day, r["overdue"], r["batch"]) for r in handler.reports().collect())
    assert reports() == sorted(REPORTS)
    # The fourth batch comes again, as after a crash: it makes the same reports.
    again = spark.createDataFrame(
        [("o4", [dt.date(2024, 1, 4), dt.date(2024, 1, 15)], False, dt.datetime(2024, 1, 3, 10))], "order_id string, days array<date>, delivered boolean, purchased timestamp_ntz"
    )
    handler(again, 3)
    assert reports() == sorted(REPORTS)
