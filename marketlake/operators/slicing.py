"""Filing orders and their children under the order's purchase day.

One plan covers every day at once; there is no loop over days.

* :func:`dated_orders` stamps each order row with ``purchase_date``.
* :func:`children_by_day` files a child table (lines, payments, reviews) under
  the purchase day of its order by an inner equi-join, so a repeated order row
  repeats its children and orphans fall out.
* :func:`first_seen_rows` keeps the fact rows that fall on their key's first day,
  which is the set form of "no row with this key on any earlier day".
* :func:`with_dimension` swaps a key for the dimension record it names.

Equality is plain ``=``: a null key never matches anything.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, day_prefix_filter, purchase_date, strict_timestamp_or_fail

PURCHASE_TS = "order_purchase_timestamp"
DAY = "purchase_date"


def with_purchase_date(orders: DataFrame, on_bad: str = "fail") -> DataFrame:
    """All order rows with their ``purchase_date`` (null when the timestamp is null)."""
    return orders.withColumn(DAY, purchase_date(PURCHASE_TS, on_bad=on_bad))


def dated_orders(orders: DataFrame, on_bad: str = "fail") -> DataFrame:
    """Order rows that have a purchase day, with ``purchase_date`` appended.

    Rows with a null timestamp are left out; malformed text fails the job
    (``on_bad='fail'``) or is left out as well (``on_bad='null'``).  Repeated
    rows are kept as often as they occur.
    """
    return with_purchase_date(orders, on_bad).where(F.col(DAY).isNotNull())


def purchase_times(orders: DataFrame) -> DataFrame:
    """``order_id``, the original text, its zone-less timestamp and its day, for every row."""
    ts = strict_timestamp_or_fail(PURCHASE_TS)
    return orders.select(
        "order_id", PURCHASE_TS, ts.alias("purchase_ts"), ts.cast("date").alias(DAY)
    )


def order_days(dated: DataFrame) -> DataFrame:
    """The narrow ``(order_id, purchase_date)`` projection children inherit their day from.

    Not deduplicated: a repeated order row files its children twice.
    """
    return dated.select("order_id", DAY)


def children_by_day(child: DataFrame, days: DataFrame, key: str = "order_id") -> DataFrame:
    """Child rows, columns unchanged, plus the ``purchase_date`` of every matching order row."""
    joined = child.alias("c").join(days.alias("o"), F.col(f"c.{key}") == F.col(f"o.{key}"), "inner")
    return joined.select(*[F.col(f"c.`{c}`") for c in child.columns], F.col(f"o.{DAY}").alias(DAY))


def orders_on_day(orders: DataFrame, day: _dt.date | str) -> DataFrame:
    """Order rows purchased on ``day``, columns unchanged."""
    day = as_date(day)
    return orders.where(day_prefix_filter(PURCHASE_TS, day)).where(
        purchase_date(PURCHASE_TS) == F.lit(day)
    )


def orders_before_day(orders: DataFrame, day: _dt.date | str) -> DataFrame:
    """History: order rows purchased on a calendar day strictly before ``day``."""
    return orders.where(purchase_date(PURCHASE_TS) < F.lit(as_date(day)))


def orders_through_day(orders: DataFrame, day: _dt.date | str) -> DataFrame:
    """Cumulative orders: rows purchased on ``day`` or earlier."""
    return orders.where(purchase_date(PURCHASE_TS) <= F.lit(as_date(day)))


def history_items(items: DataFrame, orders: DataFrame, day: _dt.date | str) -> DataFrame:
    """Lines of every order purchased before ``day``, line columns only."""
    history = orders_before_day(orders, day).select("order_id")
    joined = items.alias("c").join(history.alias("o"), F.col("c.order_id") == F.col("o.order_id"), "inner")
    return joined.select(*[F.col(f"c.`{c}`") for c in items.columns])


def first_days(facts: DataFrame, key: str, day_col: str = DAY) -> DataFrame:
    """``(key, first_day)``: the earliest day each non-null key occurs on.

    A plain ``min`` aggregate, so each task pre-aggregates before the shuffle and a
    key with a huge share of the rows costs no more than any other key.
    """
    return facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(day_col).alias("first_day"))


def first_seen_rows(facts: DataFrame, key: str, day_col: str = DAY) -> DataFrame:
    """Fact rows on a day when no row of an earlier day has the same key.

    A key is new on day D exactly when D is its first day, so every row on the
    first day is kept (whatever its time), repeats stay repeated, and rows with a
    null key are always kept, since null equals nothing.  The join matches on both
    key and day, which spreads a heavy key's rows over its many days.
    """
    firsts = first_days(facts, key, day_col).withColumnRenamed(key, "_fs_key")
    cond = (F.col(key) == F.col("_fs_key")) & (F.col(day_col) == F.col("first_day"))
    joined = facts.join(firsts, cond, "left")
    return joined.where(F.col(key).isNull() | F.col("first_day").isNotNull()).select(*facts.columns)


def first_seen_rows_before(today: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Single-day form: rows of ``today`` whose key appears in no row of ``history``.

    History is cut to the day's keys and then to one row per key, so a key with a
    huge past costs no more than any other.
    """
    earlier = rows_with_keys(history.select(key), today, key).distinct()
    return today.join(earlier, key, "left_anti").select(*today.columns)


def rows_with_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Those of ``rows`` whose key occurs in ``wanted``."""
    return rows.join(wanted.select(key).distinct(), key, "left_semi").select(*rows.columns)


def with_dimension(facts: DataFrame, dim: DataFrame, key: str, day_col: str = DAY) -> DataFrame:
    """The dimension record for every fact row, plus the fact's day.

    One row per matching pair, so neither side is deduplicated; null and unknown
    keys give no row.
    """
    f = facts.select(F.col(key).alias("_dim_key"), F.col(day_col).alias(day_col))
    joined = dim.join(f, dim[key] == f["_dim_key"], "inner")
    return joined.select(*[dim[f"`{c}`"] for c in dim.columns], F.col(day_col))


def distinct_order_days(orders: DataFrame) -> DataFrame:
    """Every purchase day with an order, ascending, with the null day first when present."""
    return (
        orders.select(purchase_date(PURCHASE_TS).alias(DAY))
        .distinct()
        .orderBy(F.col(DAY).asc_nulls_first())
    )


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in columns])
