"""Streaming daily datasets.

* :func:`orders_by_day_stream` stamps arriving order rows with their purchase day.
* :func:`children_by_day_stream` joins two streams (orders and a child table) on
  ``order_id``.  No watermark is set because nothing may be dropped for
  lateness: a line may arrive long before or after its order, so both sides are
  kept in the join state (use the RocksDB state store for large inputs).
* :func:`dated_keys_stream` narrows dated order lines to ``(key, purchase_date)``
  for the first-seen jobs.

Sinks are Parquet folders partitioned by day with a checkpoint, so a restarted
query resumes from its last committed batch without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import slicing as S
from ..sources import lake

DAY = S.DAY
#: Tasks, and so files, over which a micro-batch spreads the orders of one day.
DAY_SLICES = 4


def orders_by_day_stream(orders: DataFrame) -> DataFrame:
    """Dated order rows; a malformed purchase time fails the query."""
    return S.dated_orders(orders)


def children_by_day_stream(orders: DataFrame, child: DataFrame) -> DataFrame:
    """Child rows with the purchase day of every matching dated order row (stream-stream inner join)."""
    days = S.order_days(S.dated_orders(orders)).withColumnRenamed("order_id", "_order_id")
    joined = child.join(days, F.col("order_id") == F.col("_order_id"), "inner")
    return joined.select(*[F.col(f"`{c}`") for c in child.columns], F.col(DAY))


def write_partitioned_stream(
    df: DataFrame, path: str, checkpoint: str, trigger_once: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start a Parquet file sink partitioned by year, month and day of ``purchase_date``.

    Each micro-batch brings a day's rows together first, in a few slices of its
    orders: it adds few files per day, and no single task writes a large day.
    """
    piece = F.pmod(F.xxhash64("order_id"), F.lit(DAY_SLICES))
    writer = (
        lake.with_partition_columns(df.repartition(DAY, piece)).writeStream.format("parquet")
        .option("path", path).option("checkpointLocation", checkpoint)
        .partitionBy(*lake.PARTITION_COLUMNS).outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """Committed rows of a file sink (the sink's log hides uncommitted files)."""
    return spark.read.schema(schema).parquet(path)
