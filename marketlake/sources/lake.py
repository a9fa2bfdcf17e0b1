"""The daily lake: where datasets are written and how they are read back.

Layouts
-------
* **Dataset-first** (the default): ``{root}/{dataset}/year=YYYY/month=MM/day=DD/part-*.parquet``.
  The folder hierarchy is dataset, year, month, day; the Hive-style names let
  Spark prune folders when a reader filters on them, and a large day may span
  several files.  Rows keep every source column unchanged and carry
  ``purchase_date`` as a data column as well.
* **Day-first**: ``{root}/year=YYYY/month=MM/day=DD/dataset={dataset}/part-*.parquet``;
  all datasets of one day share the day's folder.
* **Snapshots**: ``{root}/{dataset}`` (one folder per lookup table) or, flat,
  ``{root}/{dataset}.parquet`` directly under the root.

Writes go through Spark's file commit protocol, so a failed job never exposes
partial files (uncommitted output stays in hidden ``_temporary`` folders).
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import padded_date_parts
from .files import exists

PARTITION_COLUMNS = ("year", "month", "day")
DAY_FIRST_COLUMNS = ("year", "month", "day", "dataset")

#: Session setting naming the lake root used by the ready-made jobs.
LAKE_ROOT_CONF = "marketlake.lake.root"


def lake_root(spark: SparkSession, source_root: str | None = None) -> str:
    """The lake root for the ready-made jobs.

    Taken from the ``marketlake.lake.root`` setting.  When that is unset the lake
    goes under the cluster's shared ``spark.checkpoint.dir``, in a folder named
    after the source root so that different inputs never share a lake.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not shared:
        raise RuntimeError(
            f"set {LAKE_ROOT_CONF} or spark.checkpoint.dir to a shared folder for the lake"
        )
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12] if source_root else "default"
    return f"{shared.rstrip('/')}/marketlake-lake-{tag}"


def with_partition_columns(df: DataFrame, day_col: str = "purchase_date") -> DataFrame:
    yyyy, mm, dd = padded_date_parts(day_col)
    return df.withColumn("year", yyyy).withColumn("month", mm).withColumn("day", dd)


def day_first_dir(root: str, dataset: str, day: _dt.date) -> str:
    return f"{root.rstrip('/')}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}/dataset={dataset}"


def dataset_path(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{dataset}"


def day_dir(root: str, dataset: str, day: _dt.date) -> str:
    return f"{dataset_path(root, dataset)}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def _rebalanced(df: DataFrame, day_col: str = "purchase_date") -> DataFrame:
    # REBALANCE clusters each day's rows into few tasks (few files per day folder)
    # while letting adaptive execution split a day that is much larger than the rest.
    return df.hint("rebalance", day_col)


@contextlib.contextmanager
def partitioned_write_settings(spark: SparkSession):
    """Session settings for the duration of a day-partitioned write.

    Coalescing the rebalanced shuffle would put many small days into one task that
    then writes their files one after another; without it each day is written by
    its own task, while oversized days are still split by the rebalance.
    """
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def _write_partitioned(df: DataFrame, path: str, overwrite: str, columns, compression: str, extra=None) -> None:
    out = with_partition_columns(_rebalanced(df))
    for name, value in (extra or {}).items():
        out = out.withColumn(name, F.lit(value))
    with partitioned_write_settings(df.sparkSession):
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite)
            .option("compression", compression)
            .partitionBy(*columns)
            .parquet(path)
        )


def write_daily_dataset(df: DataFrame, root: str, dataset: str, compression: str = "zstd") -> str:
    """Replace a whole dataset: every day is rewritten and days that vanished are removed."""
    path = dataset_path(root, dataset)
    _write_partitioned(df, path, "static", PARTITION_COLUMNS, compression)
    return path


def overwrite_days(df: DataFrame, root: str, dataset: str, compression: str = "zstd") -> str:
    """Rewrite only the day folders that ``df`` has rows for; other days stay untouched."""
    path = dataset_path(root, dataset)
    _write_partitioned(df, path, "dynamic", PARTITION_COLUMNS, compression)
    return path


def overwrite_day_slice(df: DataFrame, root: str, dataset: str, day: _dt.date, compression: str = "zstd") -> str:
    """Overwrite one day folder of a dataset with ``df``'s rows, even when there are none.

    The rows must all belong to ``day``; an empty slice still leaves a schema-only
    file, so readers see the day as present and empty.
    """
    path = day_dir(root, dataset, day)
    df.hint("rebalance").write.mode("overwrite").option("compression", compression).parquet(path)
    return path


def read_daily_dataset(spark: SparkSession, root: str, dataset: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a dataset-first dataset back with its rows and ``purchase_date``.

    The partition columns are read as text so that ``month=01`` stays ``'01'``.
    """
    reader = spark.read.option("basePath", dataset_path(root, dataset))
    if schema is not None:
        full = T.StructType(
            list(schema.fields) + [T.StructField(c, T.StringType(), True) for c in PARTITION_COLUMNS]
        )
        reader = reader.schema(full)
    return reader.parquet(dataset_path(root, dataset))


def write_snapshot(df: DataFrame, path: str, compression: str = "zstd") -> str:
    """Replace an undated snapshot at ``path`` with ``df``, unchanged."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return path


def write_day_first(df: DataFrame, root: str, dataset: str, compression: str = "zstd") -> str:
    """Write a dataset into the day-first layout, replacing only the (day, dataset) folders it has rows for."""
    _write_partitioned(df, root, "dynamic", DAY_FIRST_COLUMNS, compression, extra={"dataset": dataset})
    return root


def _day_first_slices(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/year=*/month=*/day=*/dataset={dataset}"


def has_day_first(spark: SparkSession, root: str, dataset: str) -> bool:
    """Whether the day-first layout holds any day of a dataset."""
    return exists(spark, _day_first_slices(root, dataset))


def read_day_first(spark: SparkSession, root: str, dataset: str, schema: T.StructType) -> DataFrame:
    """Read one dataset back from the day-first layout, with its ``purchase_date``."""
    full = T.StructType(
        list(schema.fields) + [T.StructField(c, T.StringType(), True) for c in DAY_FIRST_COLUMNS]
    )
    return (
        spark.read.schema(full)
        .option("basePath", root)
        .parquet(_day_first_slices(root, dataset))
    )


def day_counts(spark: SparkSession, root: str, datasets) -> DataFrame:
    """``(dataset, purchase_date, row_count)`` of committed dataset-first files, in one scan.

    Only the ``purchase_date`` column is read; the dataset is taken from each
    file's path.  Datasets without committed files contribute no rows.
    """
    paths = [dataset_path(root, name) for name in datasets if exists(spark, dataset_path(root, name))]
    schema = T.StructType([T.StructField("purchase_date", T.DateType())])
    if not paths:
        return spark.createDataFrame([], "dataset string, purchase_date date, row_count bigint")
    df = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)
    name = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/year=[^/]*/month=[^/]*/day=[^/]*/[^/]*$", 1)
    return df.groupBy(name.alias("dataset"), "purchase_date").agg(F.count(F.lit(1)).alias("row_count"))


def day_first_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(dataset, purchase_date, row_count)`` of a day-first layout, in one scan."""
    schema = T.StructType(
        [T.StructField("purchase_date", T.DateType())]
        + [T.StructField(c, T.StringType(), True) for c in DAY_FIRST_COLUMNS]
    )
    df = spark.read.schema(schema).parquet(root)
    return df.groupBy("dataset", "purchase_date").agg(F.count(F.lit(1)).alias("row_count"))
