"""Which day slices a batch of late, back-dated orders makes wrong.

Late orders add rows to the orders, lines, payments and reviews slices of their
own purchase days.  For the first-seen datasets they can also move a key's first
day earlier, which removes the key from its old day's slice and adds it to the
new one, or add rows to a key's existing first day.  Only those slices need
rewriting.  Everything here is aggregates over keys: no fact rows are gathered.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import slicing as S
from .daily import CHILD_SOURCES

DAY = S.DAY

#: First-seen datasets: (dataset, facts, key, dimension export).
FIRST_SEEN = (
    ("customers", "orders", "customer_id", "buyers"),
    ("sellers", "lines", "seller_id", "merchants"),
    ("products", "lines", "product_id", "catalog_products"),
)


def _facts(orders: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    dated = S.dated_orders(orders)
    return {"orders": dated, "lines": S.children_by_day(items, S.order_days(dated))}


def stale_slices(loaded_orders: DataFrame, late_orders: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """``(dataset, purchase_date, change, keys)`` of every slice the late orders change.

    ``change`` is ``rows_added`` (more rows for a day), ``keys_added`` (keys whose
    first day becomes this day) or ``keys_removed`` (keys that move to an earlier
    day); ``keys`` counts the keys concerned (for plain datasets, the late order
    rows of the day).
    """
    old = _facts(loaded_orders, sources["order_items"])
    new = _facts(late_orders, sources["order_items"])
    parts = [
        new["orders"].groupBy(DAY).agg(F.count(F.lit(1)).alias("keys"))
        .select(F.lit("orders").alias("dataset"), DAY, F.lit("rows_added").alias("change"), "keys")
    ]
    late_days = S.order_days(new["orders"])
    for name, src in CHILD_SOURCES.items():
        rows = S.children_by_day(sources[src], late_days)
        parts.append(rows.groupBy(DAY).agg(F.count(F.lit(1)).alias("keys")).select(
            F.lit(name).alias("dataset"), DAY, F.lit("rows_added").alias("change"), "keys"))
    for dataset, facts, key, dim in FIRST_SEEN:
        known = sources[dim].select(key)
        before = S.first_days(old[facts].select(key, DAY), key).withColumnRenamed("first_day", "_old")
        late = S.first_days(new[facts].select(key, DAY), key).withColumnRenamed("first_day", "_late")
        moves = late.join(known, key, "left_semi").join(before, key, "left")
        change = (
            F.when(F.col("_old").isNull(), F.array(F.struct(F.col("_late").alias("d"), F.lit("keys_added").alias("c"))))
            .when(F.col("_late") < F.col("_old"), F.array(
                F.struct(F.col("_old").alias("d"), F.lit("keys_removed").alias("c")),
                F.struct(F.col("_late").alias("d"), F.lit("keys_added").alias("c"))))
            .when(F.col("_late") == F.col("_old"), F.array(F.struct(F.col("_old").alias("d"), F.lit("rows_added").alias("c"))))
        )
        hits = moves.select(key, F.explode_outer(change).alias("h")).where(F.col("h").isNotNull())
        parts.append(hits.groupBy(F.col("h.d").alias(DAY), F.col("h.c").alias("change")).agg(
            F.count(F.lit(1)).alias("keys")).select(F.lit(dataset).alias("dataset"), DAY, "change", "keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dataset", DAY, "change", F.col("keys").cast("long").alias("keys"))
