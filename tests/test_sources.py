"""Reading exports: CSV edge cases, binding by name and required columns."""

import os

import pytest

from marketlake.plans import daily as D
from marketlake.sources import exports as X
from marketlake.sources.csv import csv_scan

from . import golden


def test_csv_quoting_and_empties(spark, tmp_path):
    # Made-up rows for the test: a BOM, CRLF line ends, no final newline, a quoted
    # comma, a doubled quote, a quoted line break, "" beside a bare empty field and
    # a leading zero.
    text = ('﻿id,city,note,zip\r\n'
            '1,"sao paulo, sp","he said ""hi""",01037\r\n'
            '2,rio,"two\r\nlines",\r\n'
            '3,"",,00001')
    path = os.path.join(tmp_path, "t.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    rows = {r["id"]: r for r in csv_scan(spark, path, multiline=True).collect()}
    assert list(rows["1"].asDict()) == ["id", "city", "note", "zip"]
    assert rows["1"]["city"] == "sao paulo, sp"
    assert rows["1"]["note"] == 'he said "hi"'
    assert rows["1"]["zip"] == "01037"
    assert rows["2"]["note"] == "two\r\nlines"
    assert rows["2"]["zip"] is None
    assert rows["3"]["city"] == ""
    assert rows["3"]["note"] is None


def test_types_are_inferred_on_request(spark, tmp_path):
    path = os.path.join(tmp_path, "t.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("n,x,t\n1,0.5,a\n2,,b\n")
    assert [t for _, t in csv_scan(spark, path, infer_types=True).dtypes] == ["int", "double", "string"]


def test_csv_exports_give_the_same_lake(spark, tmp_path):
    frames, _ = golden.sources(spark)
    for name, df in frames.items():
        df.write.parquet(str(tmp_path / "parquet" / f"{name}.parquet"))
        df.write.option("header", True).option("escape", '"').csv(str(tmp_path / "csv" / f"{name}.csv"))
    manifests = [
        sorted(map(tuple, D.backfill_all_days(spark, {n: X.read_stored_export(spark, str(tmp_path / kind), n) for n in frames}, str(tmp_path / "lake" / kind)).collect()))
        for kind in ("parquet", "csv")
    ]
    assert manifests[0] == manifests[1] != []


def test_missing_required_column_names_the_table(spark):
    df = spark.createDataFrame([("o1",)], "order_id string")
    with pytest.raises(X.MissingColumnError, match="shop_orders"):
        X.conform_export(df, "shop_orders")


def test_binding_is_by_name(spark):
    df = spark.createDataFrame([("x", 7, "o1")], "extra string, customer_id bigint, order_id string")
    df = df.withColumn("order_purchase_timestamp", df["extra"])
    out = X.conform_export(df, "shop_orders")
    assert out.columns[:3] == ["order_id", "customer_id", "order_status"]
    assert out.columns[-1] == "extra"
    row = out.first()
    assert (row["order_id"], row["customer_id"]) == ("o1", 7)
