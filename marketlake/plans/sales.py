"""Sales and customer reports over the raw exports.

Lines are the distinct rows of the line export, amounts become decimal(19,2)
before they are summed, and an order has the purchase days of all its dated
rows.  Every report aggregates before its shuffle, so a seller or day with a
large share of the lines costs no more than the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.conversions import to_money, to_timestamp
from ..operators import slicing as S

DAY = S.DAY


def _order_days(orders: DataFrame) -> DataFrame:
    return S.dated_orders(orders).select("order_id", DAY).distinct()


def _total(amount: str, lines: DataFrame) -> Column:
    return F.coalesce(F.sum(to_money(F.col(amount), lines.schema[amount].dataType)), F.lit(0)).cast("decimal(29,2)")


def seller_daily_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, revenue and freight per seller and purchase day of the lines' orders."""
    lines = lines.distinct()
    return lines.join(_order_days(orders), "order_id").groupBy("seller_id", DAY).agg(
        F.count(F.lit(1)).alias("line_count"), _total("price", lines).alias("revenue"), _total("freight_value", lines).alias("freight")
    )


def monthly_category_sales(orders: DataFrame, lines: DataFrame, products: DataFrame, names: DataFrame) -> DataFrame:
    """Lines and revenue per month and product category, under its English name where there is one.

    A line counts once per month; a product listed under several categories
    counts under each, and lines of unknown products have a null category.
    """
    lines = lines.distinct()
    months = _order_days(orders).select("order_id", F.trunc(DAY, "month").alias("month")).distinct()
    listed = products.where("product_category_name is not null").select("product_id", F.trim(F.lower("product_category_name")).alias("name"))
    english = names.select(F.col("product_category_name").alias("name"), "product_category_name_english")
    category = F.coalesce("product_category_name_english", "name").alias("category")
    listed = listed.join(english, "name", "left").select("product_id", category).distinct()
    return lines.join(months, "order_id").join(listed, "product_id", "left").groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("line_count"), _total("price", lines).alias("revenue")
    )


def late_deliveries_by_day(orders: DataFrame) -> DataFrame:
    """Orders delivered, and delivered after the estimated day, per purchase day.

    Orders whose delivery time is there but unreadable are counted apart.
    """
    time = lambda c: to_timestamp(F.col(c), orders.schema[c].dataType).cast("date")
    delivered, estimated = time("order_delivered_customer_date"), time("order_estimated_delivery_date")
    readable = delivered.isNotNull() & estimated.isNotNull()
    per_order = S.dated_orders(orders).groupBy(DAY, "order_id").agg(
        F.max(readable).alias("readable"),
        F.max(F.coalesce(readable & (delivered > estimated), F.lit(False))).alias("late"),
        F.max(F.col("order_delivered_customer_date").isNotNull()).alias("given"),
    )
    return per_order.groupBy(DAY).agg(
        F.count_if("readable").alias("delivered_orders"),
        F.count_if("late").alias("late_orders"),
        F.count_if(F.col("given") & ~F.col("readable")).alias("malformed_orders"),
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month order again in each later month."""
    active = (
        S.dated_orders(orders).where("customer_id is not null").select("customer_id", F.trunc(DAY, "month").alias("month")).distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    counts = active.join(first, "customer_id").groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.where("month = cohort_month").select("cohort_month", F.col("active_customers").alias("cohort_customers"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    return counts.join(sizes, "cohort_month").select("cohort_month", since, "active_customers", "cohort_customers")


def lead_funnel_by_origin(leads: DataFrame, deals: DataFrame, lines: DataFrame) -> DataFrame:
    """Leads, won leads, sellers gained and those sellers' revenue per lead origin (case ignored)."""
    leads = leads.select("mql_id", F.lower("origin").alias("origin")).distinct()
    won = leads.join(deals.select("mql_id", "seller_id").distinct(), "mql_id")
    lines = lines.distinct()
    revenue = lines.groupBy("seller_id").agg(_total("price", lines).alias("revenue"))
    gained = won.select("origin", "seller_id").where("seller_id is not null").distinct().join(revenue, "seller_id", "left")
    counts = {
        "leads": leads.groupBy("origin").agg(F.count_distinct("mql_id").alias("leads")),
        "won": won.groupBy(F.col("origin").alias("won_origin")).agg(F.count_distinct("mql_id").alias("won_leads")),
        "gained": gained.groupBy(F.col("origin").alias("gained_origin")).agg(F.count(F.lit(1)).alias("sellers"), F.sum("revenue").alias("revenue")),
    }
    return (
        counts["leads"]
        .join(counts["won"], F.col("origin").eqNullSafe(F.col("won_origin")), "left")
        .join(counts["gained"], F.col("origin").eqNullSafe(F.col("gained_origin")), "left")
        .select(
            "origin", "leads", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("won_leads", "sellers")],
            F.coalesce("revenue", F.lit(0)).cast("decimal(29,2)").alias("revenue"),
        )
    )
