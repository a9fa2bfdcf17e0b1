"""The seven daily datasets and the jobs that write them to the lake.

Datasets, each filed under the purchase day of its order:

===============  =========================================================
orders           every dated order row
order-reviews    reviews of dated orders
order-items      order lines of dated orders
order-payments   payments of dated orders
customers        buyer record on the customer's first purchase day, once per order that day
sellers          merchant record on the seller's first selling day, once per line that day
products         product record on the product's first selling day, once per line that day
===============  =========================================================

Nothing is deduplicated: a repeated order row repeats its children, a seller with
three lines on its first day appears three times, and a key listed twice in its
dimension doubles again.  Orders without a purchase time reach no dataset; a
malformed purchase time fails the run before any daily write.

The full backfill writes each dataset once, partitioned by day, so the number of
writes and joins does not depend on how many days there are.  Later datasets
read the narrow columns they need back from datasets already written, which
keeps each job's lineage short and lets an interrupted run resume per dataset.
"""

from __future__ import annotations

import datetime as _dt
import functools
import hashlib
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import as_date, is_strict_timestamp
from ..operators import slicing as S
from ..sources import lake
from ..sources.files import committed
from .together import run_together

DAY = S.DAY

#: Dataset names of the daily lake, in write order.
DAILY_DATASETS: tuple[str, ...] = (
    "orders", "order-reviews", "order-items", "order-payments", "customers", "sellers", "products",
)

#: Child datasets and the export each is cut from.
CHILD_SOURCES = {"order-reviews": "order_reviews", "order-items": "order_items", "order-payments": "order_payments"}

#: First-seen datasets: (fact dataset, key column, dimension export).
FIRST_SEEN = {
    "customers": ("orders", "customer_id", "buyers"),
    "sellers": ("order-items", "seller_id", "merchants"),
    "products": ("order-items", "product_id", "catalog_products"),
}

MANIFEST_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField(DAY, T.DateType()),
    T.StructField("row_count", T.LongType()),
])


class UnparsableTimestampError(ValueError):
    """A purchase time is not a valid ``yyyy-MM-dd HH:mm:ss`` text."""


# --------------------------------------------------------------------------- builders


def orders_by_day(orders: DataFrame) -> DataFrame:
    return S.dated_orders(orders)


def child_by_day(orders: DataFrame, child: DataFrame) -> DataFrame:
    return S.children_by_day(child, S.order_days(S.dated_orders(orders)))


def orders_of_new_customers(orders: DataFrame) -> DataFrame:
    return S.first_seen_rows(S.dated_orders(orders), "customer_id")


def items_of_new(orders: DataFrame, items: DataFrame, key: str) -> DataFrame:
    return S.first_seen_rows(child_by_day(orders, items), key)


#: Number of slices each (key, day) count is split into, which bounds how many
#: copies a single aggregated row expands to when the multiplicity is restored.
COUNT_SLICES = 16


def first_day_records(
    facts: DataFrame, key: str, dim: DataFrame, slices: int = COUNT_SLICES, slice_by: str = "order_id"
) -> DataFrame:
    """Dimension rows on their key's first day, once per fact row of that day.

    The facts are pre-aggregated map-side to ``(key, day, slice) -> rows``, with
    the slice a hash of ``slice_by`` (the order id), so the shuffles carry counts rather
    than fact rows and a key with a huge share of the facts is spread over its
    days and slices.  First days come from a window over that small table; the
    matching counts are joined to the dimension and expanded back to one row per
    fact.
    """
    slice_of = F.pmod(F.xxhash64(F.col(slice_by)), F.lit(slices)) if slice_by in facts.columns else F.lit(0)
    counts = (
        facts.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_k"), F.col(DAY), slice_of.alias("_slice"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # A key has at most (days x slices) count rows, so this window partition stays
    # small however many facts the key has, and the facts are read only once.
    first = F.min(DAY).over(Window.partitionBy("_k"))
    on_first = counts.withColumn("_first", first).where(F.col(DAY) == F.col("_first")).select("_k", DAY, "_n")
    joined = dim.join(on_first, dim[key] == F.col("_k"), "inner")
    expanded = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    return expanded.select(*[dim[f"`{c}`"] for c in dim.columns], F.col(DAY))


def build_daily_datasets(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """All seven datasets as lazy plans over the raw exports (nothing written)."""
    dated = S.dated_orders(sources["shop_orders"])
    days = S.order_days(dated)
    out = {"orders": dated}
    for name, src in CHILD_SOURCES.items():
        out[name] = S.children_by_day(sources[src], days)
    for name, (fact, key, dim) in FIRST_SEEN.items():
        out[name] = first_day_records(out[fact], key, sources[dim])
    return out


# --------------------------------------------------------------------------- checks


def unparsable_purchase_times(orders: DataFrame) -> DataFrame:
    """Order rows whose non-null purchase time is not a valid timestamp."""
    ts = F.col(S.PURCHASE_TS)
    return orders.where(ts.isNotNull() & ~is_strict_timestamp(ts))


def assert_purchase_times_parse(orders: DataFrame) -> None:
    """Fail before any write when some purchase time is malformed.

    Reads only the timestamp and id columns and stops at the first bad row.
    """
    bad = unparsable_purchase_times(orders).select("order_id", S.PURCHASE_TS).limit(1).collect()
    if bad:
        raise UnparsableTimestampError(
            f"unparsable purchase timestamp {bad[0][1]!r} on order {bad[0][0]!r}; nothing was written"
        )


# --------------------------------------------------------------------------- lake jobs


def manifest_from_counts(counts: DataFrame, since: _dt.date | None = None) -> DataFrame:
    """Expand per-day counts to every dataset on every order day, zeros included.

    Order days are the days the ``orders`` dataset holds rows for.
    """
    if since is not None:
        counts = counts.where(F.col(DAY) >= F.lit(since))
    days = counts.where(F.col("dataset") == "orders").select(DAY)
    grid = days.select(F.explode(F.array(*[F.lit(n) for n in DAILY_DATASETS])).alias("dataset"), DAY)
    return (
        grid.join(counts, ["dataset", DAY], "left")
        .select("dataset", DAY, F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
    )


def manifest(spark: SparkSession, root: str, since: _dt.date | None = None) -> DataFrame:
    """``(dataset, purchase_date, row_count)`` for every dataset on every order day, zeros included.

    Counts come from the committed files themselves, read in one scan of the
    ``purchase_date`` column, so the manifest describes what readers see.
    """
    return manifest_from_counts(lake.day_counts(spark, root, DAILY_DATASETS), since)


@dataclass
class RunLedger:
    """Commit markers of one backfill run, keyed by a fingerprint of its inputs.

    A marker is written, through Spark's commit protocol, only after its dataset
    has been committed, so a marker's presence means the dataset is complete for
    exactly these inputs.
    """

    spark: SparkSession
    root: str
    fingerprint: str

    def _path(self, dataset: str) -> str:
        return f"{self.root}/_runs/{self.fingerprint}/{dataset}"

    def done(self, dataset: str) -> bool:
        return committed(self.spark, self._path(dataset)) and self.spark.read.schema("state string").json(self._path(dataset)).first().state == "committed"

    def mark(self, dataset: str, state: str) -> None:
        """Record that a dataset is being written, or that it is committed."""
        self.spark.createDataFrame([(dataset, self.fingerprint, state)], "dataset string, fingerprint string, state string") \
            .coalesce(1).write.mode("overwrite").json(self._path(dataset))


def input_fingerprint(frames: Mapping[str, DataFrame]) -> str | None:
    """Fingerprint of the input files (paths, sizes, modification times), or None if some input is not read from files."""
    parts = []
    for name in sorted(frames):
        try:
            files = frames[name].select(*[f"_metadata.{c}" for c in ("file_path", "file_size", "file_modification_time")])
        except AnalysisException:
            return None
        each = files.distinct().select(F.xxhash64(*files.columns).cast("decimal(38,0)").alias("file"))
        parts.append(each.agg(F.lit(name).alias("name"), F.sum("file").cast("string").alias("files")))
    rows = functools.reduce(DataFrame.union, parts).collect()
    return hashlib.sha1(repr(sorted(map(tuple, rows), key=str)).encode()).hexdigest()[:16]


def _dataset_schemas(sources: Mapping[str, DataFrame]) -> dict[str, T.StructType]:
    return {name: df.schema for name, df in build_daily_datasets(sources).items()}


def backfill_all_days(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    root: str,
    resume: bool = False,
) -> DataFrame:
    """Rebuild the whole daily lake and return its manifest.

    Each dataset is replaced as a whole (days that vanished disappear).  With
    ``resume=True`` datasets already committed by a run over the same inputs are
    kept, so a stopped run finishes without redoing work; partial output of the
    stopped run is discarded by the rewrite of its dataset.
    """
    fingerprint = input_fingerprint(sources)
    if resume and fingerprint is None:
        raise ValueError("only a backfill of stored exports can be resumed: changes to other inputs go unnoticed")
    orders = sources["shop_orders"]
    assert_purchase_times_parse(orders)
    schemas = _dataset_schemas(sources)
    ledger = RunLedger(spark, root, fingerprint or "unstored")

    def written(name: str) -> DataFrame:
        return lake.read_daily_dataset(spark, root, name, schemas[name]).select(*schemas[name].fieldNames())

    plans = {
        "orders": lambda: S.dated_orders(orders),
        **{
            name: (lambda src=src: S.children_by_day(sources[src], written("orders").select("order_id", DAY)))
            for name, src in CHILD_SOURCES.items()
        },
        **{
            name: (lambda fact=fact, key=key, dim=dim: first_day_records(written(fact), key, sources[dim]))
            for name, (fact, key, dim) in FIRST_SEEN.items()
        },
    }

    def write(name: str) -> None:
        if resume and ledger.done(name):
            return
        # An interrupted write must not pass for the committed one it replaces.
        ledger.mark(name, "writing")
        lake.write_daily_dataset(plans[name](), root, name)
        ledger.mark(name, "committed")

    # The settings belong to the session, so they hold until the last of the writes is done.
    with lake.partitioned_write_settings(spark):
        for names in (["orders"], CHILD_SOURCES, FIRST_SEEN):
            run_together(spark, write, names)
    return manifest(spark, root)


def extract_day(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    root: str,
    day: _dt.date | str,
) -> DataFrame:
    """Write the seven slices of one purchase day, judged only against earlier days.

    Each slice folder is overwritten, empty ones included; other days are left
    alone.  Returns one manifest row per dataset, or no rows when no order falls
    on ``day`` (and then nothing is written).
    """
    day = as_date(day)
    orders = sources["shop_orders"]
    assert_purchase_times_parse(orders)
    today = S.orders_on_day(orders, day).withColumn(DAY, F.lit(day))
    if not today.limit(1).collect():
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    schemas = _dataset_schemas(sources)

    def written(name: str) -> DataFrame:
        return spark.read.schema(schemas[name]).parquet(lake.day_dir(root, name, day))

    def first_seen(fact: str, key: str, dim: str) -> DataFrame:
        facts = written(fact).select(key, DAY)
        if fact == "orders":
            history = S.orders_before_day(orders, day)
        else:
            # Only lines that share a key with the day's can matter.
            history = S.history_items(S.rows_with_keys(sources["order_items"], facts, key), orders, day)
        return S.with_dimension(S.first_seen_rows_before(facts, history, key), sources[dim], key)

    # Later slices read the earlier ones back, so each plan starts from one day's rows.
    slices = {
        "orders": lambda: today,
        **{n: (lambda src=src: S.children_by_day(sources[src], S.order_days(written("orders")))) for n, src in CHILD_SOURCES.items()},
        **{n: (lambda args=args: first_seen(*args)) for n, args in FIRST_SEEN.items()},
    }
    rows = []
    for name in DAILY_DATASETS:
        lake.overwrite_day_slice(slices[name](), root, name, day)
        rows.append((name, day, written(name).count()))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def _last_files(rows: DataFrame) -> DataFrame:
    """(day, file): one file name per day, which changes whenever the day is rewritten."""
    return rows.groupBy(DAY).agg(F.max("_metadata.file_path").alias("file"))


def _untouched_days(before: DataFrame, after: DataFrame) -> list[_dt.date]:
    """Days whose files a write left as they were: the new rows do not fall on them any more."""
    return sorted(r[0] for r in before.join(after, [DAY, "file"]).select(DAY).collect())


def _holds_days_before(spark: SparkSession, orders: DataFrame, root: str, cutoff: _dt.date) -> bool:
    """Whether all datasets are committed and hold the orders of every day before ``cutoff``."""
    if not all(committed(spark, lake.dataset_path(root, name)) for name in DAILY_DATASETS):
        return False
    stored = lake.day_counts(spark, root, ["orders"]).select(DAY, "row_count")
    given = S.dated_orders(orders).groupBy(DAY).agg(F.count(F.lit(1)).alias("row_count"))
    return given.where(F.col(DAY) < F.lit(cutoff)).join(stored, [DAY, "row_count"], "left_anti").isEmpty()


def incremental_extract(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    root: str,
    cutoff: _dt.date | str,
) -> DataFrame:
    """Add every day on or after ``cutoff`` to a lake that holds the days before it.

    Only orders from the cutoff on are joined to their lines, payments and reviews.
    First-seen slices compare with the earlier days stored in the lake.  Only day
    folders on or after the cutoff are rewritten, and one that has no rows any
    more is left empty.  A lake that lacks earlier days is filled from the start.
    """
    cutoff = as_date(cutoff)
    orders = sources["shop_orders"]
    assert_purchase_times_parse(orders)
    if not _holds_days_before(spark, orders, root, cutoff):
        backfill_all_days(spark, sources, root)
        return manifest(spark, root, since=cutoff)
    schemas = _dataset_schemas(sources)
    is_new = F.col(DAY) >= F.lit(cutoff)

    def written(name: str) -> DataFrame:
        return lake.read_daily_dataset(spark, root, name, schemas[name])

    def first_seen(fact: str, key: str, dim: str) -> DataFrame:
        facts = written(fact).select("order_id", key, DAY)
        unseen = S.first_seen_rows_before(facts.where(is_new), facts.where(~is_new), key)
        return first_day_records(unseen, key, sources[dim])

    plans = {
        "orders": lambda: S.dated_orders(orders).where(is_new),
        **{
            n: (lambda src=src: S.children_by_day(sources[src], S.order_days(written("orders").where(is_new))))
            for n, src in CHILD_SOURCES.items()
        },
        **{n: (lambda args=args: first_seen(*args)) for n, args in FIRST_SEEN.items()},
    }
    for name in DAILY_DATASETS:
        before = _last_files(written(name).where(is_new)).checkpoint()
        lake.overwrite_days(plans[name](), root, name)
        for day in _untouched_days(before, _last_files(written(name).where(is_new))):
            lake.overwrite_day_slice(spark.createDataFrame([], schemas[name]), root, name, day)
    return manifest(spark, root, since=cutoff)


def quarantine_bad_purchase_timestamps(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    root: str,
) -> DataFrame:
    """Backfill from the orders with usable purchase times; set the others aside.

    Quarantined rows (null or malformed time) are written to
    ``{root}/_quarantine/orders`` with a ``reason`` of ``'null'`` or ``'unparsable'``
    and returned: ``order_id``, ``order_purchase_timestamp``, ``reason``.
    """
    orders = sources["shop_orders"]
    ts = F.col(S.PURCHASE_TS)
    reason = F.when(ts.isNull(), F.lit("null")).when(~is_strict_timestamp(ts), F.lit("unparsable"))
    tagged = orders.withColumn("reason", reason)
    quarantine_path = f"{root}/_quarantine/orders"
    lake.write_snapshot(tagged.where(F.col("reason").isNotNull()), quarantine_path)
    clean = dict(sources)
    clean["shop_orders"] = tagged.where(F.col("reason").isNull()).drop("reason")
    backfill_all_days(spark, clean, root)
    return spark.read.schema(tagged.schema).parquet(quarantine_path).select("order_id", S.PURCHASE_TS, "reason")


def date_first_layout(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    root: str,
) -> DataFrame:
    """Write all seven datasets in the day-first layout and return the manifest.

    Each write replaces only the (day, dataset) folders it has rows for, so a day
    can be rewritten without touching other days or datasets; a dataset's day
    folder the write left untouched has lost its rows and is overwritten empty.
    """
    assert_purchase_times_parse(sources["shop_orders"])
    full = build_daily_datasets(sources)

    def files(name: str) -> DataFrame:
        return _last_files(lake.read_day_first(spark, root, name, full[name].schema))

    for name in DAILY_DATASETS:
        before = files(name).checkpoint() if lake.has_day_first(spark, root, name) else None
        lake.write_day_first(full[name], root, name)
        for day in _untouched_days(before, files(name)) if before is not None else []:
            spark.createDataFrame([], full[name].schema).write.mode("overwrite").parquet(lake.day_first_dir(root, name, day))
    return manifest_from_counts(lake.day_first_counts(spark, root))
