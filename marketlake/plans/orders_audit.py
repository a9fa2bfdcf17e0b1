"""Checks and profiles of orders: late arrivals, unbalanced payments and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.conversions import to_money, to_timestamp
from ..operators import slicing as S


def late_arrivals_by_day(orders: DataFrame, loads: DataFrame) -> DataFrame:
    """Per purchase day, how many orders came in the next night's load, and how many days it took to have 99 % of them.

    An order arrives with its earliest readable load.
    """
    loaded = to_timestamp(F.col("loaded_at"), loads.schema["loaded_at"].dataType)
    arrived = loads.groupBy("order_id").agg(F.min(loaded).cast("date").alias("load_day"))
    placed = S.dated_orders(orders).select("order_id", S.DAY).distinct().join(arrived, "order_id", "left")
    # From here on, at most one row per purchase day and delay.
    delays = placed.groupBy(S.DAY, "load_day").agg(F.count(F.lit(1)).alias("n")).withColumn("delay", F.greatest(F.datediff("load_day", S.DAY), F.lit(0)))
    delays = delays.withColumn("delay", F.when(F.col("load_day").isNotNull(), F.col("delay")))
    day = Window.partitionBy(S.DAY)
    so_far = F.sum(F.when(F.col("load_day").isNotNull(), F.col("n"))).over(day.orderBy(F.col("delay").asc_nulls_last()))
    enough = F.col("load_day").isNotNull() & (so_far * 100 >= F.sum("n").over(day) * 99)
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias
    return delays.withColumn("enough", enough).groupBy(S.DAY).agg(
        F.sum("n").alias("orders"),
        total(F.col("delay") <= 1)("next_day_orders"),
        total(F.col("load_day").isNull())("unloaded_orders"),
        F.max("load_day").alias("last_load_day"),
        F.min(F.when(F.col("enough"), F.col("delay"))).alias("days_to_99_percent"),
    )


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the price and freight of their lines; repeated rows count once."""
    money = lambda df, c: F.coalesce(to_money(F.col(c), df.schema[c].dataType), F.lit(0).cast("decimal(19,2)"))
    due = items.distinct().select("order_id", F.explode(F.array(money(items, "price"), money(items, "freight_value"))).alias("due"), F.lit(None).cast("decimal(19,2)").alias("paid"))
    paid = payments.distinct().select("order_id", F.lit(None).cast("decimal(19,2)").alias("due"), money(payments, "payment_value").alias("paid"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0).cast("decimal(29,2)")).cast("decimal(29,2)").alias(c)
    sums = due.unionByName(paid).groupBy("order_id").agg(total("due"), total("paid"))
    return sums.where("due <> paid").withColumn("difference", (F.col("paid") - F.col("due")).cast("decimal(29,2)"))


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every two products of a common order, how many orders hold both, and the lift over chance."""
    held = items.select("order_id", "product_id").where("order_id is not null and product_id is not null").distinct().checkpoint()
    orders = held.select("order_id").distinct().count()
    single = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = held.withColumnRenamed("product_id", "product_a").join(held.withColumnRenamed("product_id", "product_b"), "order_id").where("product_a < product_b")
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    for side in ("a", "b"):
        counted = counted.join(single.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a") * F.col("orders_b").cast("double"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
