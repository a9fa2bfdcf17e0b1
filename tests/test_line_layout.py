"""The lookup layout keeps all lines and lets one filter skip most of them."""

import datetime as dt
import random
from collections import Counter

from marketlake import jobs
from marketlake.plans import line_layout

from .compare import assert_same_multiset, rows_of_spark
from .conftest import data_dir


def test_all_lines_are_kept_and_counted(spark):
    lines = jobs.items_by_day(spark, data_dir("odd"))
    got = {r["lookup"]: r for r in jobs.fast_line_lookup(spark, data_dir("odd")).collect()}
    stored = spark.read.parquet(spark.conf.get("marketlake.lake.root") + "/order-lines-by-place")
    rows = lines.collect()
    assert_same_multiset(rows_of_spark(stored), rows_of_spark(lines), "stored lines")
    monday = lambda day: day - dt.timedelta(days=day.weekday())
    for name, value in (("seller", lambda r: r["seller_id"]), ("product", lambda r: r["product_id"]), ("week", lambda r: monday(r["purchase_date"]))):
        top, n = min(Counter(map(value, rows)).items(), key=lambda c: (-c[1], c[0]))
        assert (got[name]["value"], got[name]["line_count"]) == (str(top), n)
        assert n / len(rows) <= got[name]["read_share"] <= 1 and n / len(rows) <= got[name]["day_layout_share"] <= 1


def test_each_lookup_reads_a_small_share(spark, tmp_path):
    rng = random.Random(8)
    rows = [(f"o{k}", f"{rng.getrandbits(64):016x}"[:3], int(rng.paretovariate(0.7)), dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(300))) for k in range(20_000)]
    lines = spark.createDataFrame(rows, "order_id string, product_id string, seller_id long, purchase_date date")
    line_layout.write_lines(lines, str(tmp_path / "lines"))
    for r in line_layout.busiest_lookups(spark, str(tmp_path / "lines")).collect():
        assert r["read_share"] < r["line_count"] / len(rows) + 0.35
        assert r["lookup"] == "week" or r["day_layout_share"] > 0.9


def test_no_lines(spark, tmp_path):
    lines = spark.createDataFrame([], "order_id string, product_id string, seller_id long, purchase_date date")
    line_layout.write_lines(lines, str(tmp_path / "none"))
    assert line_layout.busiest_lookups(spark, str(tmp_path / "none")).count() == 0
