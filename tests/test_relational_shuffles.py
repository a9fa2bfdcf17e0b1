"""How much the checks of the relational model deal out and store."""

import pytest
from pyspark.sql import functions as F

from marketlake.plans import relational as REL
from marketlake.sources import exports as X

from .compare import shuffled_bytes


@pytest.fixture
def no_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, old)


def code(column):
    return F.md5(F.col(column).cast("string"))


def test_order_lines_are_dealt_out_once_for_their_key_and_order(spark, no_broadcast):
    items = spark.range(8000).select(
        F.md5(F.floor(F.col("id") / 2).cast("string")).alias("order_id"), (F.col("id") % 2).alias("order_item_id"), code("id").alias("product_id"),
        F.lit(1).alias("seller_id"), F.lit("2022-01-01 00:00:00").alias("shipping_limit_date"), F.lit(1.0).alias("price"), F.lit(1.0).alias("freight_value"))
    parents = {
        "orders": spark.range(1).select(code("id").alias("order_id")), "product": spark.range(8000).select(code("id").alias("product_id")),
        "seller": spark.range(2).select(F.col("id").cast("int").alias("seller_id")),
    }
    once = shuffled_bytes(spark, lambda: items.distinct().write.format("noop").mode("overwrite").save())
    checked = REL.check(REL.CONTRACTS["order_item"], REL.Candidates({"order_items": items})["order_item"], parents)
    used = shuffled_bytes(spark, lambda: checked.write.format("noop").mode("overwrite").save())
    assert used < 4.5 * once
    assert {tuple(r) for r in checked.groupBy("failed_rules").count().collect() for r in [(tuple(r[0]), r[1])]} == {((), 2), (("foreign_key",), 7998)}


def test_orders_are_dealt_out_before_their_steps(spark, no_broadcast):
    day = F.date_add(F.lit("2022-01-01").cast("date"), (F.col("id") % 900).cast("int")).cast("string")
    orders = spark.range(8000).select(code("id").alias("order_id"), F.lit("delivered").alias("order_status"), *[F.concat(day, F.lit(f" 0{k}:00:00")).alias(c) for k, c in enumerate(REL.MILESTONES)])
    once = shuffled_bytes(spark, lambda: orders.distinct().write.format("noop").mode("overwrite").save())
    texts = spark.createDataFrame([(k, s) for k, s in enumerate(REL.MILESTONES.values())], "order_status_type_id int, order_status_type_code string")
    candidates = REL.Candidates({"shop_orders": orders})
    candidates._cache["order_status_type"] = texts
    steps = []
    # Only the numbering runs here; the codes are joined later.
    used = shuffled_bytes(spark, lambda: steps.append(candidates["order_step"]))
    assert used < 1.5 * once
    assert steps[0].agg(F.count_distinct("order_step_id"), F.max("order_step_id")).first() == (32000, 32000)


def test_generated_ids_are_not_counted(spark):
    rows = spark.createDataFrame([(1, "a", 1, None, None)], "order_step_id int, order_id string, order_status_type_id int, creation_date string, comment string")
    plan = REL.check(REL.CONTRACTS["order_step"], rows, None)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Aggregate" not in plan


def test_raw_values_are_stored_for_rejected_rows_only(spark, tmp_path):
    points = spark.createDataFrame([(1, "santos", "sp"), (2, "Olinda", "pe")], "location_id long, city string, state string")
    stored = REL.run_validation(spark, {"geo_points": points}, str(tmp_path), ["location"])["location"]
    assert {(r["location_id"], r["source"] and r["source"]["city"]) for r in stored.collect()} == {(1, None), (2, "Olinda")}


def test_tables_are_stored_with_strong_compression(spark, tmp_path):
    points = spark.createDataFrame([(1, "santos", "sp")], "location_id long, city string, state string")
    REL.run_validation(spark, {"geo_points": points}, str(tmp_path), ["location"])
    files = list(tmp_path.rglob("*.parquet"))
    assert files and all(".zstd." in f.name for f in files)


def test_values_are_converted_once(spark):
    rows = spark.createDataFrame([("r1", "o1", 5, "2022-01-01 1:02:03"), ("r2", "o1", 6, "2022-02-30 00:00:00"), ("r3", None, None, None)],
                                 "review_id string, order_id string, score int, creation_date string")
    checked = REL.check(REL.CONTRACTS["order_review"], rows, None)
    assert checked._jdf.queryExecution().optimizedPlan().toString().count("try_cast(creation_date") == 1
    assert {r.review_id: (str(r.creation_date), r.failed_rules) for r in checked.collect()} == {
        "r1": ("2022-01-01 01:02:03", []), "r2": ("None", ["type", "range"]), "r3": ("None", ["not_null"])}


@pytest.fixture
def looked_up(monkeypatch):
    """The code tables whose texts were looked up in the exports."""
    tables, texts = [], REL._code_texts
    monkeypatch.setattr(REL, "_code_texts", lambda sources, table: tables.append(table) or texts(sources, table))
    return tables


def exports_with_statuses(spark, statuses):
    empty = {t: spark.createDataFrame([], schema) for t, schema in X.EXPORT_SCHEMAS.items()}
    orders = spark.createDataFrame([(f"o{k}", s) for k, s in enumerate(statuses)], "order_id string, order_status string")
    return empty | {"shop_orders": X.conform_export(orders.withColumns({c: F.lit(None) for c in ("customer_id", "order_purchase_timestamp")}), "shop_orders")}


def test_repair_looks_up_code_texts_once_for_both_loads(spark, tmp_path, looked_up):
    raw = exports_with_statuses(spark, ["shipped", "Shipped ", None, "", "  ", "shipped"])
    REL.repair_exports(spark, raw, str(tmp_path))
    assert sorted(looked_up) == sorted(REL.CODE_TEXTS)
    codes = {folder: sorted(r.order_status_type_code for r in REL._stored_codes(spark, str(tmp_path / folder), "order_status_type").collect())
             for folder in ("from-raw", "from-repaired")}
    assert codes == {"from-raw": ["", "  ", "Shipped ", "shipped"], "from-repaired": ["", "shipped"]}


def test_reload_looks_up_code_texts_and_stored_codes_once(spark, tmp_path, looked_up, monkeypatch):
    REL.run_validation(spark, exports_with_statuses(spark, ["shipped", None]), str(tmp_path))
    looked_up.clear()
    read, stored = [], REL._stored_codes
    monkeypatch.setattr(REL, "_stored_codes", lambda spark, root, table: read.append(table) or stored(spark, root, table))
    REL.reload_relational_model(spark, exports_with_statuses(spark, ["shipped", "approved", None]), str(tmp_path))
    assert sorted(looked_up) == sorted(read) == sorted(REL.CODE_TEXTS)
