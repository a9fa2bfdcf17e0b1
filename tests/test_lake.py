"""Writing the lake: backfill, resume, one-day extract, incremental, quarantine, layouts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlake.plans import daily as D
from marketlake.plans import lookups
from marketlake.sources import lake

from . import golden
from .test_golden import by_day

DAYS = [dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 2, 29)]


@pytest.fixture()
def src(spark):
    return golden.sources(spark)[0]


def _lake_by_day(spark, root, schemas):
    return {n: by_day(n, lake.read_daily_dataset(spark, root, n, schemas[n])) for n in D.DAILY_DATASETS}


def _expected():
    return {n: {d: sorted(v) for d, v in days.items() if v} for n, days in golden.EXPECTED.items()}


def _manifest(df):
    return sorted((r["dataset"], r["purchase_date"], r["row_count"]) for r in df.collect())


def _expected_manifest():
    return sorted((n, dt.date.fromisoformat(d), len(v)) for n, days in golden.EXPECTED.items() for d, v in days.items())


def test_backfill_writes_every_dataset_and_manifest(spark, src, tmp_path):
    root = str(tmp_path / "lake")
    assert _manifest(D.backfill_all_days(spark, src, root)) == _expected_manifest()
    schemas = D._dataset_schemas(src)
    assert _lake_by_day(spark, root, schemas) == _expected()
    # source columns come back unchanged, with the purchase day
    o = lake.read_daily_dataset(spark, root, "orders", schemas["orders"]).where(F.col("order_id") == "o2").first()
    assert o["order_purchase_timestamp"] == "2020-01-01 23:59:59" and (o["year"], o["month"], o["day"]) == ("2020", "01", "01")


def test_backfill_replaces_vanished_days(spark, src, tmp_path):
    root = str(tmp_path / "lake")
    D.backfill_all_days(spark, src, root)
    fewer = dict(src, shop_orders=src["shop_orders"].where(~F.col("order_id").isin("o5", "o6", "o9")))
    D.backfill_all_days(spark, fewer, root)
    days = {r[0] for r in lake.read_daily_dataset(spark, root, "orders", D._dataset_schemas(src)["orders"])
            .select("purchase_date").distinct().collect()}
    assert days == {dt.date(2020, 1, 1), dt.date(2020, 1, 2)}


def test_resume_after_interruption(spark, src, tmp_path, monkeypatch):
    root = str(tmp_path / "lake")
    for name, df in src.items():
        df.write.parquet(str(tmp_path / name))
    stored = {name: spark.read.parquet(str(tmp_path / name)) for name in src}
    D.backfill_all_days(spark, stored, root)
    write = lake.write_daily_dataset

    def stopped(df, root, dataset):
        if dataset == "order-items":
            write(df.limit(0), root, dataset)
            raise RuntimeError("stopped while writing")
        return write(df, root, dataset)

    # A second run over the same exports stops after the old lines are gone.
    monkeypatch.setattr(lake, "write_daily_dataset", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        D.backfill_all_days(spark, stored, root)
    monkeypatch.setattr(lake, "write_daily_dataset", write)
    assert _manifest(D.backfill_all_days(spark, stored, root, resume=True)) == _expected_manifest()
    assert _lake_by_day(spark, root, D._dataset_schemas(src)) == _expected()


def test_inputs_that_are_not_stored_cannot_be_resumed(spark, src, tmp_path):
    with pytest.raises(ValueError, match="stored"):
        D.backfill_all_days(spark, src, str(tmp_path / "lake"), resume=True)


def test_extract_day_equals_backfill_slice(spark, src, tmp_path):
    root = str(tmp_path / "lake")
    schemas = D._dataset_schemas(src)
    for d in DAYS:
        out = _manifest(D.extract_day(spark, src, root, d))
        assert out == [m for m in _expected_manifest() if m[1] == d]
    assert _lake_by_day(spark, root, schemas) == _expected()
    assert D.extract_day(spark, src, root, dt.date(2020, 1, 3)).count() == 0


def test_incremental_extends_the_lake(spark, src, tmp_path):
    root = str(tmp_path / "lake")
    cutoff = dt.date(2020, 1, 2)
    early = dict(src, shop_orders=src["shop_orders"].where(F.col("order_purchase_timestamp") < "2020-01-02"))
    D.backfill_all_days(spark, early, root)
    manifest = _manifest(D.incremental_extract(spark, src, root, cutoff))
    assert manifest == [m for m in _expected_manifest() if m[1] >= cutoff]
    assert _lake_by_day(spark, root, D._dataset_schemas(src)) == _expected()


def test_incremental_fills_a_lake_that_lacks_earlier_days(spark, src, tmp_path):
    root = str(tmp_path / "lake")
    cutoff = dt.date(2020, 1, 2)
    D.extract_day(spark, src, root, DAYS[2])
    assert _manifest(D.incremental_extract(spark, src, root, cutoff)) == [m for m in _expected_manifest() if m[1] >= cutoff]
    assert _lake_by_day(spark, root, D._dataset_schemas(src)) == _expected()


def test_bad_timestamp_fails_before_any_write_and_quarantine_sets_it_aside(spark, tmp_path):
    bad = golden.ORDERS + [("o10", "c3", "2020-02-30 00:00:00")]
    src = golden.sources(spark, bad)[0]
    root = str(tmp_path / "lake")
    with pytest.raises(D.UnparsableTimestampError):
        D.backfill_all_days(spark, src, root)
    assert not os.path.exists(os.path.join(root, "orders"))
    q = sorted((r["order_id"], r["reason"]) for r in D.quarantine_bad_purchase_timestamps(spark, src, root).collect())
    assert q == [("o10", "unparsable"), ("o7", "null")]
    assert _lake_by_day(spark, root, D._dataset_schemas(src)) == _expected()


def test_day_first_layout_round_trip(spark, src, tmp_path):
    root = str(tmp_path / "byday")
    assert _manifest(D.date_first_layout(spark, src, root)) == _expected_manifest()
    schemas = D._dataset_schemas(src)
    got = by_day("sellers", lake.read_day_first(spark, root, "sellers", schemas["sellers"]))
    assert got == _expected()["sellers"]
    assert os.path.isdir(os.path.join(root, "year=2020", "month=01", "day=01", "dataset=order-items"))


def test_lookup_snapshots_replace(spark, tmp_path):
    names = spark.createDataFrame([("a", "a_en"), ("b", "b_en")], "product_category_name string, product_category_name_english string")
    geo = spark.createDataFrame([(1, "x"), (1, "x")], "location_id int, city string")
    root = str(tmp_path / "lake")
    for flat in (False, True):
        for _ in range(2):
            got = {r["dataset"]: r["row_count"] for r in lookups.publish_lookups(
                spark, {"category_names": names, "geo_points": geo}, root, flat=flat).collect()}
            assert got == {"ref-product-category-name-translation": 2, "ref-geolocation": 2}
    assert os.path.isdir(os.path.join(root, "ref-geolocation.parquet"))


def test_incremental_empties_a_day_whose_slice_vanished(spark, src, tmp_path):
    """Removing o3 moves seller s2's first day from 2020-01-02 to 2020-02-29."""
    root = str(tmp_path / "lake")
    D.backfill_all_days(spark, src, root)
    changed = dict(src, shop_orders=src["shop_orders"].where(F.col("order_id") != "o3"))
    D.incremental_extract(spark, changed, root, dt.date(2020, 1, 2))
    schemas = D._dataset_schemas(src)
    got = by_day("sellers", lake.read_daily_dataset(spark, root, "sellers", schemas["sellers"]))
    want = by_day("sellers", D.build_daily_datasets(changed)["sellers"])
    assert got == want == {"2020-01-01": ["s1", "s1", "s1"], "2020-02-29": ["s2"]}


def test_day_first_rewrite_clears_vanished_slices(spark, src, tmp_path):
    root = str(tmp_path / "byday")
    D.date_first_layout(spark, src, root)
    changed = dict(src, shop_orders=src["shop_orders"].where(F.col("order_id") != "o3"))
    manifest = _manifest(D.date_first_layout(spark, changed, root))
    schemas = D._dataset_schemas(src)
    got = by_day("sellers", lake.read_day_first(spark, root, "sellers", schemas["sellers"]))
    assert got == {"2020-01-01": ["s1", "s1", "s1"], "2020-02-29": ["s2"]}
    assert ("sellers", dt.date(2020, 1, 2), 0) in manifest
