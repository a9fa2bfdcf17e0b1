"""Small DataFrame helpers the corpus operators share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of narrow keys that are broadcast at most; beyond that the join shuffles.
BROADCAST_ROWS = 2_000_000


def column(df: DataFrame, name: str):
    """The column of that exact name, dots and back-ticks included."""
    return df["`" + name.replace("`", "``") + "`"]


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow, materialised table for broadcast if its counted rows stay within the bound."""
    return F.broadcast(df) if df.count() <= max_rows else df


def lists(values, offsets) -> pa.ListArray:
    """An Arrow list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def shared_folder(spark: SparkSession) -> str:
    """A folder that the driver and all executors see, also set for `checkpoint()`.

    It is the session's `spark.checkpoint.dir`; only where that is unset, a folder
    in the warehouse.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder is None:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")
