"""The key index finds what a full check finds, load by load, and reads only the buckets it needs."""

from collections import Counter

import pytest

from marketlake.operators.key_index import KeyIndex

LINES = "order_id string, item long, seller long"
LOADS = [
    [("a", 1, 1), ("a", 2, 1), ("b", 1, 9), ("c", 1, 1), ("c", 1, 2), (None, 1, None)],
    [("a", 1, 2), ("c", 1, 1), ("d", 1, 9), ("d", 1, 9), ("e", 1, None), ("b", None, 1)],
    [("a", 1, 1), ("f", 1, 2)],
    [],
]


def broken(rows):
    """(rule, order_id, item) of every row and rule, from all rows at once."""
    n = Counter(r[:2] for r in rows)
    return Counter(("key", *r[:2]) for r in rows if None in r[:2] or n[r[:2]] > 1) + Counter(("seller", *r[:2]) for r in rows if r[2] == 9)


@pytest.fixture()
def index(spark, tmp_path):
    index = KeyIndex(spark, str(tmp_path / "index"), ["order_id", "item"], {"seller": "sellers"}, buckets=4)
    index.know("sellers", spark.createDataFrame([(1,), (2,), (2,), (None,)], "id long"))
    return index


def test_loads_add_up_to_a_full_check(spark, index):
    rows = []
    for load in LOADS:
        before, rows = broken(rows), rows + load
        index.add(spark.createDataFrame(load, LINES))
        found = index.violations().collect()
        assert Counter(tuple(r[:3]) for r in found) == broken(rows)
        assert Counter(tuple(r[:3]) for r in found if not r["is_new"]) == before


def test_a_load_that_stopped_is_written_again(spark, index, monkeypatch):
    index.add(spark.createDataFrame(LOADS[0], LINES))
    with monkeypatch.context() as stopped:
        stopped.setattr(KeyIndex, "_orphans", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            index.add(spark.createDataFrame(LOADS[1], LINES))
    assert Counter(tuple(r[:3]) for r in index.violations().collect()) == broken(LOADS[0])
    index.add(spark.createDataFrame(LOADS[1], LINES))
    assert Counter(tuple(r[:3]) for r in index.violations().collect()) == broken(LOADS[0] + LOADS[1])


def test_only_touched_buckets_are_read(spark, index):
    index.add(spark.createDataFrame([(f"o{k}", 1, 1) for k in range(200)], LINES))
    one = spark.createDataFrame([("o7", 1, 1)], LINES)
    read = index._touched(f"{index.root}/keys", one.select("order_id", "item"))
    folders = {r[0] for r in read.selectExpr("regexp_extract(_metadata.file_path, 'bucket=([0-9]+)', 1)").distinct().collect()}
    assert len(folders) == 1
    assert "PartitionFilters: [isnotnull(bucket" in read._jdf.queryExecution().executedPlan().toString()


def test_a_very_frequent_key_is_listed_row_by_row(spark, index):
    index.add(spark.range(25_001).selectExpr("'a' AS order_id", "1L AS item", "1L AS seller"))
    assert index.violations().count() == 25_001
