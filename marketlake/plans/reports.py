"""Reports over the daily lake's inputs: first-seen register, growth, orphans and profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import day_first_path, dataset_first_path
from ..operators import slicing as S
from .daily import DAILY_DATASETS

DAY = S.DAY

#: Entities of the first-seen register: (entity, fact source, key, dimension export).
ENTITIES = (
    ("customer", "orders", "customer_id", "buyers"),
    ("seller", "items", "seller_id", "merchants"),
    ("product", "items", "product_id", "catalog_products"),
)


def _facts(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    dated = S.dated_orders(sources["shop_orders"])
    items = S.children_by_day(sources["order_items"], S.order_days(dated))
    return {"orders": dated, "items": items}


def first_seen_dates(sources: Mapping[str, DataFrame]) -> DataFrame:
    """``(entity, entity_key, first_day)`` for every customer, seller and product ever bought.

    A key's first-seen day is the minimum purchase day of its facts; keys absent
    from their dimension table are left out.  Only aggregates and semi joins, so
    no per-row fan-out is ever materialised.
    """
    facts = _facts(sources)
    parts = []
    for entity, fact, key, dim in ENTITIES:
        firsts = S.first_days(facts[fact].select(key, DAY), key)
        known = firsts.join(sources[dim].select(key), key, "left_semi")
        parts.append(known.select(
            F.lit(entity).alias("entity"), F.col(key).cast("string").alias("entity_key"), F.col("first_day")
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def new_entity_counts_by_day(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Orders per day and the number of customers, sellers and products first seen that day."""
    facts = _facts(sources)
    daily = facts["orders"].groupBy(DAY).agg(F.count(F.lit(1)).alias("order_rows"))
    out = daily
    for entity, fact, key, dim in ENTITIES:
        firsts = S.first_days(facts[fact].select(key, DAY), key)
        known = firsts.join(sources[dim].select(key), key, "left_semi")
        per_day = known.groupBy(F.col("first_day").alias(DAY)).agg(F.count(F.lit(1)).alias(f"new_{entity}s"))
        out = out.join(per_day, DAY, "left")
    return out.select(
        DAY, "order_rows",
        *[F.coalesce(F.col(f"new_{e}s"), F.lit(0)).cast("long").alias(f"new_{e}s") for e, *_ in ENTITIES],
    )


#: References the daily extraction relies on: (child, column, parent, key).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "catalog_products", "product_id"),
    ("order_items", "seller_id", "merchants", "seller_id"),
    ("won_deals", "seller_id", "merchants", "seller_id"),
    ("shop_orders", "customer_id", "buyers", "customer_id"),
    ("buyers", "location_id", "geo_points", "location_id"),
    ("merchants", "location_id", "geo_points", "location_id"),
    ("won_deals", "mql_id", "lead_contacts", "mql_id"),
)


def orphan_children_report(sources: Mapping[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Per reference, child rows (and distinct values) whose non-null value finds no parent.

    Children are pre-aggregated to ``(value, rows)`` before the anti join, so the
    shuffle carries one row per distinct value, not one per child row.
    """
    parts = []
    for child, col, parent, key in references:
        per_value = (
            sources[child].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v"))
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        parents = sources[parent].select(F.col(key).alias("_v"))
        orphans = per_value.join(parents, "_v", "left_anti")
        parts.append(orphans.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.lit(1)).cast("long").alias("orphan_keys"),
        ).select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"), F.lit(parent).alias("parent_table"),
            "orphan_rows", "orphan_keys",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dataset_day_paths(orders: DataFrame, datasets: Sequence[str] = DAILY_DATASETS) -> DataFrame:
    """Object key of every dataset slice on every order day, in both layouts."""
    days = S.dated_orders(orders).select(DAY).distinct()
    grid = days.select(F.explode(F.array(*[F.lit(d) for d in datasets])).alias("dataset"), DAY)
    return grid.select(
        "dataset", DAY,
        dataset_first_path("dataset", DAY).alias("dataset_first_path"),
        day_first_path("dataset", DAY).alias("day_first_path"),
    )


#: log2 of the HLL sketch size: 2^14 slots, about 0.8% relative standard error,
#: a few kilobytes per group, merged map-side before any shuffle.
SKETCH_LG_K = 14


def _distinct_sketch(c: str, lg_k: int = SKETCH_LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k))


def approx_distinct_buyers_by_day(orders: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Dated order rows per day and an estimate of the distinct buyers that day, from one sketch per day."""
    return S.dated_orders(orders).groupBy(DAY).agg(
        F.count(F.lit(1)).alias("order_rows"),
        _distinct_sketch("customer_id", lg_k).cast("double").alias("buyers_estimate"),
    )


#: Columns profiled by :func:`approx_key_cardinality`, per export.
PROFILED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("shop_orders", "order_id"), ("shop_orders", "customer_id"),
    ("order_items", "order_id"), ("order_items", "product_id"), ("order_items", "seller_id"),
    ("order_payments", "order_id"), ("order_reviews", "review_id"), ("buyers", "customer_id"),
    ("merchants", "seller_id"), ("catalog_products", "product_id"), ("geo_points", "location_id"),
    ("category_names", "product_category_name"), ("lead_contacts", "mql_id"), ("won_deals", "mql_id"),
)


def approx_key_cardinality(sources: Mapping[str, DataFrame], columns=PROFILED_COLUMNS, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact row and non-null counts and an estimated distinct count per profiled key column.

    One pass per table computes all of its counts and sketches.
    """
    by_table: dict[str, list[str]] = {}
    for t, c in columns:
        by_table.setdefault(t, []).append(c)
    parts = []
    for t, cols in by_table.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            aggs += [F.count(c).alias(f"_nn{i}"), _distinct_sketch(c, lg_k).alias(f"_d{i}")]
        agg = sources[t].agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_nn{i}").alias("non_null"), F.col(f"_d{i}").alias("d"))
            for i, c in enumerate(cols)
        ])).alias("p")
        parts.append(agg.select(F.col("_rows"), stacked).select(
            F.lit(t).alias("table_name"), F.col("p.column_name").alias("column_name"),
            F.col("_rows").cast("long").alias("row_count"), F.col("p.non_null").cast("long").alias("non_null"),
            F.col("p.d").cast("double").alias("distinct_estimate"),
        ))
    sketched = parts[0]
    for p in parts[1:]:
        sketched = sketched.unionByName(p)
    return sketched
