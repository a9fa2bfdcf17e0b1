"""Laws the first-seen datasets obey on the whole tables."""

import pytest
from pyspark.sql import functions as F

from marketlake import jobs

from .conftest import data_dir

DATASETS = [("first_day_customers", "customer_id"), ("first_day_sellers", "seller_id"), ("first_day_products", "product_id")]


@pytest.mark.parametrize("name, key", DATASETS)
def test_each_key_on_one_day_only(spark, name, key):
    df = getattr(jobs, name)(spark, data_dir("odd"))
    assert df.groupBy(key).agg(F.countDistinct("purchase_date").alias("d")).where(F.col("d") > 1).count() == 0


def test_growth_counts_sum_to_distinct_keys(spark):
    root = data_dir("odd")
    totals = jobs.new_entity_counts_by_day(spark, root).agg(
        F.sum("new_customers"), F.sum("new_sellers"), F.sum("new_products")).first()
    distinct = [getattr(jobs, n)(spark, root).select(k).distinct().count() for n, k in DATASETS]
    assert list(totals) == distinct
