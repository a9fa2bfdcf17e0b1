"""Daily summaries that answer questions about any range of days.

Distinct counts and percentiles cannot be added up from daily figures, but their
sketches can be merged: a theta sketch of each day's buyers, and a KLL sketch of
each seller's delivery times on each purchase day.  They are stored once, and a
question about a range merges the sketches of its days without the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.conversions import to_timestamp
from ..operators import slicing as S

#: Base-2 logarithm of the hashes a theta sketch keeps: estimates are off by about 0.8 %.
THETA_BITS = 14
#: Size of a KLL sketch: ranks are off by less than 1 %.
KLL_SIZE = 400


def daily_buyers(orders: DataFrame) -> DataFrame:
    """(purchase_date, buyers): a theta sketch of each day's different customers."""
    bought = S.dated_orders(orders).where("customer_id is not null")
    return bought.groupBy(S.DAY).agg(F.theta_sketch_agg("customer_id", THETA_BITS).alias("buyers"))


def buyers_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """(first_day, last_day, buyers): the merged sketch of each range with a buyer; ranges may overlap."""
    days = ranges.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias(S.DAY)).distinct()
    return summaries.join(days, S.DAY).groupBy("first_day", "last_day").agg(F.theta_union_agg("buyers", THETA_BITS).alias("buyers"))


def buyers_of_both(a: Column, b: Column) -> Column:
    """How many customers two sketches have in common, estimated."""
    return F.theta_sketch_estimate(F.theta_intersection(a, b)).cast("double")


def compare_ranges(merged: DataFrame) -> DataFrame:
    """Every two of the asked ranges, the earlier first, with their buyers and those who bought in both."""
    # As many rows as ranges were asked for: all of them go along with each.
    everyone = merged.agg(F.collect_list(F.struct("first_day", "last_day", "buyers")).alias("ranges"))
    pairs = everyone.select(F.explode("ranges").alias("a"), "ranges").select("a", F.explode("ranges").alias("b"))
    estimate = lambda c: F.theta_sketch_estimate(c).cast("double")
    return pairs.where("struct(a.first_day, a.last_day) < struct(b.first_day, b.last_day)").select(
        F.col("a.first_day").alias("first_a"), F.col("b.first_day").alias("first_b"),
        estimate("a.buyers").alias("buyers_a"), estimate("b.buyers").alias("buyers_b"), buyers_of_both(F.col("a.buyers"), F.col("b.buyers")).alias("buyers_both"),
    )


def daily_delivery_times(orders: DataFrame, items: DataFrame) -> DataFrame:
    """(seller_id, purchase_date, deliveries, hours): count and KLL sketch of the hours from purchase to delivery.

    Repeated rows count once; rows without a readable purchase or delivery time are left out.
    """
    time = lambda c: to_timestamp(F.col(c), orders.schema[c].dataType)
    delivered = orders.select("order_id", time(S.PURCHASE_TS).alias("bought"), time("order_delivered_customer_date").alias("arrived"))
    delivered = delivered.where("order_id is not null and bought is not null and arrived is not null").distinct()
    sold = items.select("order_id", "seller_id").where("order_id is not null").distinct()
    hours = F.expr("timestampdiff(SECOND, bought, arrived) / 3600D")
    return sold.join(delivered, "order_id").select("seller_id", F.to_date("bought").alias(S.DAY), hours.alias("hours")).groupBy("seller_id", S.DAY).agg(
        F.count(F.lit(1)).alias("deliveries"), F.kll_sketch_agg_double("hours", KLL_SIZE).alias("hours")
    )


def delivery_percentiles(summaries: DataFrame, period: Column) -> DataFrame:
    """Per seller and period (an expression of the purchase day): deliveries, median and 95th percentile hours."""
    merged = summaries.groupBy("seller_id", period.alias("period")).agg(F.sum("deliveries").alias("deliveries"), F.kll_merge_agg_double("hours", KLL_SIZE).alias("hours"))
    at = lambda share: F.kll_sketch_get_quantile_double("hours", F.lit(share))
    return merged.select("seller_id", "period", "deliveries", at(0.5).alias("median_hours"), at(0.95).alias("p95_hours"))
