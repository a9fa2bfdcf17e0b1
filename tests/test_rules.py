"""Each integrity rule with a passing, a failing and a null value."""

import decimal

import pytest
from pyspark.sql import functions as F

from marketlake.functions import conversions as C
from marketlake.operators import integrity as I
from marketlake.operators.keys import assign_surrogate_keys
from marketlake.plans import relational as REL
from marketlake.sources import exports as X


def _one(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_int_conversion(spark):
    df = _one(spark, ["2147483647", "2147483648", "2.0", "-5", None, "0" * 24 + "7", "12\n"], "v string")
    got = [(r[0], r[1]) for r in df.select(
        C.to_int(F.col("v"), df.schema["v"].dataType),
        C.type_violation(F.col("v"), "int", df.schema["v"].dataType)).collect()]
    assert got == [(2147483647, False), (None, True), (None, True), (-5, False), (None, False), (7, False), (None, True)]


def test_money_rounds_half_away_from_zero(spark):
    df = _one(spark, [1.005, 10.005, -0.004, -0.005, 1e17, None], "v double")
    got = [r[0] for r in df.select(C.to_money(F.col("v"), df.schema["v"].dataType)).collect()]
    assert got == [decimal.Decimal("1.01"), decimal.Decimal("10.01"), decimal.Decimal("0.00"),
                   decimal.Decimal("-0.01"), None, None]


def test_timestamp_conversion(spark):
    df = _one(spark, ["2017-1-2 3:04:05", "2023-02-30 10:11:12", "07/04/2023 13:00", "N/A",
                      "0000-00-00 00:00:00", "2023-01-01 10:00:60", None, "2023-01-01 10:00:00\n"], "v string")
    got = [r[0] for r in df.select(C.type_violation(F.col("v"), "timestamp", df.schema["v"].dataType)).collect()]
    assert got == [False, True, True, True, True, True, False, True]


def test_max_length_counts_characters_and_cuts_trailing_spaces(spark):
    accented = "é" * 50
    df = spark.createDataFrame([(1, accented), (2, "a" * 50 + " "), (3, "a" * 51), (4, None), (5, " " + "a" * 50)],
                               "customer_id int, city string")
    bad = {r["customer_id"]: r["text_length"] for r in I.check_max_length(df, "city", 50, ["customer_id"]).collect()}
    assert bad == {3: 51, 5: 51}


def test_not_null_blank_passes(spark):
    df = spark.createDataFrame([("o1", 1, ""), ("o2", None, None)], "order_id string, order_item_id int, product_id string")
    got = sorted((r["order_id"], r["column_name"]) for r in I.check_not_null(df, ["order_item_id", "product_id"], ["order_id"]).collect())
    assert got == [("o2", "order_item_id"), ("o2", "product_id")]


def test_keys(spark):
    df = spark.createDataFrame([("o1", 1), ("o1", 2), ("o2", 1), ("o2", 1), (None, 3)], "order_id string, item int")
    got = sorted((r[0] or "", r[1], r[2] or 0) for r in I.check_primary_key(df, ["order_id", "item"], ["order_id", "item"]).collect())
    assert got == [("", 3, 0), ("o2", 1, 2), ("o2", 1, 2)]


def test_unique_ignores_nulls(spark):
    df = spark.createDataFrame([("card",), ("cash",), ("card",), (None,), (None,)], "code string")
    got = sorted(r["code"] for r in I.check_unique(df, "code", ["code"]).collect())
    assert got == ["card", "card"]


def test_foreign_key_null_passes(spark):
    child = spark.createDataFrame([("a",), ("x",), (None,), ("A",)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    got = sorted(r["k"] for r in I.check_foreign_key(child, "k", parent, "k").collect())
    assert got == ["A", "x"]


def test_lowercase(spark):
    df = spark.createDataFrame([(1, "são paulo"), (2, "123"), (3, "São Paulo"), (4, None)], "location_id int, city string")
    got = [r["location_id"] for r in I.check_lowercase(df, ["city"], ["location_id"]).collect()]
    assert got == [3]


def test_non_negative_after_rounding(spark):
    df = spark.createDataFrame([(1, 0, 0.0), (2, -1, -0.004), (3, None, -0.01), (4, 2, None)],
                               "id int, installments bigint, value double")
    got = sorted((r["id"], r["column_name"]) for r in
                 I.check_non_negative(df, {"installments": "int", "value": "money"}, ["id"]).collect())
    assert got == [(2, "installments"), (3, "value")]


def test_range(spark):
    df = _one(spark, [0, 1, 5, 6, None], "score bigint")
    assert sorted(r[0] for r in I.check_range(df, "score", 1, 5).collect()) == [0, 6]


def test_surrogate_keys_are_consecutive_after_existing(spark):
    codes = _one(spark, [f"c{i:03d}" for i in range(37)], "code string")
    got = assign_surrogate_keys(codes, "id", ["code"], start_after=10, partitions=4).collect()
    ids = sorted(r["id"] for r in got)
    assert ids == list(range(11, 48))
    by_code = {r["code"]: r["id"] for r in got}
    assert [by_code[c] for c in sorted(by_code)] == ids


def _order_sources(spark, orders):
    orders = [(o, 1, status, "2020-01-01 10:00:00", None, None, None, None) for o, status in orders]
    places = [(1, "01", 0.0, 0.0, "rio", "rj")]
    return {
        name: spark.createDataFrame(rows, X.EXPORT_SCHEMAS[name])
        for name, rows in {"shop_orders": orders, "buyers": [(1, 1, "01", "rio", "rj"), (2**40, 5, "01", "rio", "rj")], "geo_points": places}.items()
    }


def test_codes_of_stored_rows_keep_their_meaning(spark, tmp_path, monkeypatch):
    root = str(tmp_path)

    def stored_steps():
        codes = REL.stored_rows(spark, root, "order_status_type")
        steps = REL.stored_rows(spark, root, "order_step").join(codes, "order_status_type_id")
        ids = sorted(r[0] for r in codes.select("order_status_type_id").collect())
        return ids, {r.order_id: r.order_status_type_code for r in steps.collect()}

    REL.load_table(spark, _order_sources(spark, [("o1", "delivered"), ("o2", "shipped")]), root, "order_step")
    assert stored_steps() == ([1, 2], {"o1": "delivered", "o2": "shipped"})
    # A new code takes the next id; the stored steps are not loaded again.
    REL.load_table(spark, _order_sources(spark, [("o1", "delivered"), ("o2", "shipped"), ("o3", "approved")]), root, "orders")
    assert stored_steps() == ([1, 2, 3], {"o1": "delivered", "o2": "shipped"})
    # A vanished code moves the ids of others, so the stored steps follow, if need be in the run after a stopped one.
    fewer = _order_sources(spark, [("o2", "shipped"), ("o3", "approved")])
    check = REL.check

    def stopped(contract, *args):
        if contract.name == "order_step":
            raise RuntimeError("stopped before the steps")
        return check(contract, *args)

    monkeypatch.setattr(REL, "check", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        REL.load_table(spark, fewer, root, "orders")
    monkeypatch.setattr(REL, "check", check)
    REL.load_table(spark, fewer, root, "orders")
    assert stored_steps() == ([1, 2], {"o2": "shipped", "o3": "approved"})


def test_reference_that_does_not_convert_breaks_the_foreign_key(spark):
    sources = _order_sources(spark, [("o1", "delivered")])
    sources["shop_orders"] = sources["shop_orders"].withColumn("customer_id", F.lit(2**40))
    checked = REL.validate(sources, ["orders"])["orders"].first()
    assert checked.failed_rules == ["type", "foreign_key"]


def test_rejected_parent_rejects_child(spark):
    cats = spark.createDataFrame([("toys",), ("TOYS",), ("books ",)], "product_category_name string")
    sources = {"catalog_products": spark.createDataFrame([
        ("p1", "toys", 1, 1, 1, 5, 1, 1, 1), ("p2", "TOYS", 1, 1, 1, 5, 1, 1, 1),
        ("p3", "books ", 1, 1, 1, -1, 1, 1, 1), ("p4", None, None, None, None, 5, 1, 1, 1),
    ], "product_id string, product_category_name string, product_name_length bigint, product_description_length bigint, "
       "product_photos_qty bigint, product_weight_g bigint, product_length_cm bigint, product_height_cm bigint, "
       "product_width_cm bigint")}
    assert cats.count() == 3
    checked = REL.validate(sources, ["product"])
    rules = {r["source"]["product_id"]: sorted(r["failed_rules"]) for r in checked["product"].collect()}
    assert rules == {"p1": [], "p2": ["foreign_key"], "p3": ["non_negative"], "p4": []}
    cat_rules = {r["source"]["product_category_name"]: r["failed_rules"] for r in checked["product_category"].collect()}
    assert cat_rules == {"toys": [], "TOYS": ["lowercase"], "books ": []}


def _all_sources(spark, orders):
    """Hand-made orders beside exports that are otherwise empty."""
    empty = {t: spark.createDataFrame([], schema) for t, schema in X.EXPORT_SCHEMAS.items()}
    return empty | _order_sources(spark, orders)


def test_reload_keeps_known_codes_and_reports_new_ones(spark, tmp_path):
    root = str(tmp_path)
    REL.run_validation(spark, _all_sources(spark, [("o1", "shipped")]), root)
    newer = _all_sources(spark, [("o1", "shipped"), ("o2", "approved"), ("o3", "approved"), ("o4", "LOST"), ("o5", None)])

    def ids():
        return {r.order_status_type_code: r.order_status_type_id for r in REL.stored_rows(spark, root, "order_status_type").collect()}

    want = sorted((t, *row) for t in ("orders", "order_step") for row in (("approved", True, 2), ("shipped", False, 1)))
    assert sorted(map(tuple, REL.reload_relational_model(spark, newer, root).collect())) == want
    # "LOST" is stored as a rejected code, so it holds an id too.
    first = ids()
    assert first["shipped"] == 1 and set(first) == {"approved", "shipped"}
    again = REL.reload_relational_model(spark, newer, root)
    assert ids() == first and not any(r.is_new for r in again.collect())


def test_a_load_that_stops_leaves_the_last_table(spark, tmp_path):
    def load(city):
        point = spark.createDataFrame([(1, "01", 0.0, 0.0, "x", "sp")], X.EXPORT_SCHEMAS["geo_points"])
        sources = _all_sources(spark, []) | {"geo_points": point.withColumn("city", city)}
        return [r.city for r in REL.load_table(spark, sources, str(tmp_path), "location").select("city").collect()]

    assert [load(F.lit(city)) for city in ("first", "second", "third")] == [["first"], ["second"], ["third"]]
    with pytest.raises(Exception, match="stopped"):
        load(F.when(F.col("lat") == 0, F.raise_error(F.lit("stopped")).cast("string")))
    assert REL.stored_rows(spark, str(tmp_path), "location").first().city == "third"


def test_repair_lets_rows_load_that_only_case_or_spaces_spoilt(spark, tmp_path):
    raw = _all_sources(spark, [("o1", " Shipped"), ("o2", "shipped"), ("o3", None)])
    raw["geo_points"] = spark.createDataFrame([(1, "01", 0.0, 0.0, "S\u00c3O  PAULO ", "SP")], X.EXPORT_SCHEMAS["geo_points"])
    got = {r.table_name: (r.valid_before, r.valid_after) for r in REL.repair_exports(spark, raw, str(tmp_path)).collect()}
    assert len(got) == len(REL.CONTRACTS)
    assert {t: n for t, n in got.items() if n != (0, 0)} == {
        "location": (0, 1), "customer": (0, 1), "orders": (0, 3), "order_status_type": (1, 1), "order_step": (0, 2)}
    stored = spark.read.parquet(str(tmp_path / "repaired" / "geo_points.parquet")).first()
    assert (stored.city, stored.state) == ("s\u00e3o  paulo", "sp")


def test_repair_counts_rows_as_they_are_written_and_numbers_messages_once(spark, tmp_path, monkeypatch):
    numbered = []
    assign = REL.assign_surrogate_keys
    monkeypatch.setattr(REL, "assign_surrogate_keys", lambda df, ident, *a, **b: numbered.append(ident) or assign(df, ident, *a, **b))
    raw = _all_sources(spark, [("o1", "shipped"), ("o1", "shipped"), (None, "shipped"), ("o2", "SHIPPED ")])
    raw["geo_points"] = spark.createDataFrame([(1, "01", 0.0, 0.0, "santos", "sp")], X.EXPORT_SCHEMAS["geo_points"])
    # Reviews made up for this test: one comes twice, one has no id, one no order.
    reviews = [("r1", "o1", "good"), ("r1", "o1", "good"), (None, "o1", "bad"), ("r2", None, "fine"), ("r3", "o2", None), ("r4", "o2", "")]
    raw["order_reviews"] = spark.createDataFrame([(r, o, 5, None, text, None, None) for r, o, text in reviews], X.EXPORT_SCHEMAS["order_reviews"])
    counts = REL.repair_exports(spark, raw, str(tmp_path))
    assert "FileScan" not in counts._jdf.queryExecution().executedPlan().toString()
    assert numbered.count("review_message_id") == 1
    for table, before, after in counts.collect():
        stored = [REL.stored_rows(spark, str(tmp_path / folder), table).count() for folder in ("from-raw", "from-repaired")]
        assert stored == [before, after], table
        if table in ("orders", "order_review", "review_message"):
            assert stored == {"orders": [1, 2], "order_review": [1, 3], "review_message": [1, 2]}[table]


def test_order_steps_tell_the_history_of_an_order(spark):
    times = ["2020-01-01 10:00:00", "2020-01-01 11:00:00", "2020-01-02 09:00:00", "2020-01-05 15:00:00"]
    orders = spark.createDataFrame([
        ("o1", 1, "delivered", *times, None), ("o1", 1, "delivered", *times, None),
        ("o2", 1, "canceled", *times[:2], None, None, None), ("o3", 1, "created", None, None, None, None, None),
    ], X.EXPORT_SCHEMAS["shop_orders"])
    assert sorted(map(tuple, REL.order_step_candidates(orders).collect()), key=str) == [
        ("o1", "approved", times[1]), ("o1", "created", times[0]), ("o1", "delivered", times[3]), ("o1", "shipped", times[2]),
        ("o2", "approved", times[1]), ("o2", "canceled", times[1]), ("o2", "created", times[0]), ("o3", "created", None)]
