"""Multiset comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = (
    "shop_orders", "order_items", "order_payments", "order_reviews", "buyers", "merchants",
    "catalog_products", "geo_points", "category_names", "lead_contacts", "won_deals", "order_loads",
)


def duck(source_root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_multiset(got, want, label=""):
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    if g != w:
        from collections import Counter
        cg, cw = Counter(got), Counter(want)
        extra = list((cg - cw).items())[:5]
        missing = list((cw - cg).items())[:5]
        raise AssertionError(f"{label}: {len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}")


def shuffled_bytes(spark, job):
    """Bytes of shuffle files that a job leaves on this machine."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    found = lambda: {str(f): f.stat().st_size for d in folders for f in Path(d).rglob("shuffle_*.data")}
    before = found()
    job()
    return sum(size for f, size in found().items() if f not in before)
