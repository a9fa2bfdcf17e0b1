"""Streaming jobs end where their batch forms are, whatever the micro-batches.

The order and line exports are split into several files, arranged so that later
files carry back-dated orders (an earlier purchase day than rows already
streamed), and each micro-batch takes one file.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import jobs
from marketlake.plans import relational as REL
from marketlake.streaming import daily
from marketlake.streaming.sources import MAX_FILES_CONF, stream_export
from marketlake.streaming.state import VersionedTable

from .compare import assert_same_multiset, rows_of_spark
from .conftest import data_dir

SPLIT = ("shop_orders", "order_items", "order_reviews")
STATIC = ("buyers", "merchants", "catalog_products", "geo_points", "category_names", "order_payments",
          "lead_contacts", "won_deals")


@pytest.fixture(scope="module")
def split_source(spark):
    """A copy of the odd tables where the streamed exports arrive as four files each.

    Files are cut by a hash of the order id, so each holds orders of every period
    and files after the first keep bringing orders older than ones already seen.
    """
    src = data_dir("odd")
    out = tempfile.mkdtemp(prefix="marketlake-stream-src-")
    for t in SPLIT:
        df = spark.read.parquet(os.path.join(src, f"{t}.parquet"))
        (df.withColumn("_part", F.pmod(F.xxhash64("order_id"), F.lit(4)))
           .repartition(4, "_part").drop("_part")
           .write.parquet(os.path.join(out, f"{t}.parquet")))
    for t in STATIC:
        spark.read.parquet(os.path.join(src, f"{t}.parquet")).write.parquet(os.path.join(out, f"{t}.parquet"))
    return out


@pytest.fixture()
def one_file_per_batch(spark, tmp_path):
    spark.conf.set(MAX_FILES_CONF, "1")
    spark.conf.set("marketlake.lake.root", str(tmp_path / "lake"))
    yield
    spark.conf.unset(MAX_FILES_CONF)


@pytest.mark.parametrize("stream_job, batch_job", [
    ("stream_orders_by_day", "orders_by_day"),
    ("stream_items_by_day", "items_by_day"),
    ("stream_reviews_by_day", "reviews_by_day"),
    ("stream_first_day_sellers", "first_day_sellers"),
    ("stream_new_entity_counts", "new_entity_counts_by_day"),
])
def test_stream_ends_like_batch(spark, split_source, one_file_per_batch, stream_job, batch_job):
    got = rows_of_spark(getattr(jobs, stream_job)(spark, split_source))
    want = rows_of_spark(getattr(jobs, batch_job)(spark, split_source))
    assert_same_multiset(got, want, stream_job)


def test_stream_rerun_changes_nothing(spark, split_source, one_file_per_batch):
    first = rows_of_spark(jobs.stream_first_day_sellers(spark, split_source))
    again = rows_of_spark(jobs.stream_first_day_sellers(spark, split_source))
    assert_same_multiset(again, first, "rerun")


def test_stream_validate_orders_matches_batch_contract(spark, split_source, one_file_per_batch):
    streamed = jobs.stream_validate_orders(spark, split_source)
    batch = jobs.contract_orders(spark, split_source)
    # Status ids are assigned as codes first appear, so compare through the codes.
    root = spark.conf.get("marketlake.lake.root")
    codes = spark.read.parquet(REL.relational_path(spark, root, "order_status_type")).select(
        F.col("source.order_status_type_id").alias("status_id"), F.col("source.order_status_type_code").alias("code"))

    def with_code(df, code_table):
        return df.join(code_table, "status_id", "left").drop("status_id")

    stream_codes = spark.read.parquet(root + "/streams/*/validate_orders/_state/status_codes/v=*").select(
        F.col("order_status_type_id").alias("status_id"), F.col("order_status_type_code").alias("code")).distinct()
    assert_same_multiset(rows_of_spark(with_code(streamed, stream_codes)), rows_of_spark(with_code(batch, codes)), "orders")


def test_old_state_versions_go_once_no_replay_needs_them(spark, tmp_path):
    schema = T.StructType([T.StructField("n", T.LongType())])
    table = VersionedTable(spark, str(tmp_path), schema)
    for batch in range(4):
        table.commit(batch, table.before(batch).unionByName(spark.createDataFrame([(batch,)], schema)))
    assert sorted(p.name for p in tmp_path.iterdir()) == ["v=2", "v=3"]
    # The last batch comes again after a restart.
    again = VersionedTable(spark, str(tmp_path), schema)
    again.commit(3, again.before(3).unionByName(spark.createDataFrame([(3,)], schema)))
    assert sorted(r.n for r in again.latest().collect()) == [0, 1, 2, 3]


def test_undeclared_columns_pass_through_a_stream(spark, tmp_path):
    row = ("o1", 1, "2020-01-01 10:00:00", "web")
    rows = spark.createDataFrame([row], "order_id string, customer_id long, order_purchase_timestamp string, channel string")
    rows.write.parquet(str(tmp_path / "shop_orders.parquet"))
    assert stream_export(spark, str(tmp_path), "shop_orders").columns[-1] == "channel"


def test_a_large_day_is_written_by_several_tasks(spark, tmp_path):
    orders = spark.range(1000).selectExpr("cast(id AS string) AS order_id", "date'2018-01-02' AS purchase_date")
    orders.write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(orders.schema).parquet(str(tmp_path / "in"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"  # small slices would be written together
    spark.conf.set(coalesce, "false")
    try:
        daily.write_partitioned_stream(stream, str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    finally:
        spark.conf.unset(coalesce)
    assert 1 < len(list((tmp_path / "out").rglob("*.parquet"))) <= daily.DAY_SLICES
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1000
