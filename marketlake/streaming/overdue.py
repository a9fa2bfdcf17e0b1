"""Overdue orders, reported while order rows stream in.

The stream keeps one small state per order: the estimated days that its rows have
named and whether any row shows a delivery.  Each micro-batch passes on only the
orders it touched.  :class:`OverdueOrders` files them by estimated day, so that a
micro-batch reads back only the months whose days have just passed or whose
orders have just changed, never the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.conversions import to_timestamp
from ..sources.files import exists


def order_states(orders: DataFrame) -> DataFrame:
    """Per order, its estimated days, whether it is delivered, and its latest purchase time.

    Times that do not convert count as missing.  On a stream this is keyed state,
    to be read in update mode.
    """
    time = lambda c: to_timestamp(F.col(c), orders.schema[c].dataType)
    return orders.select(
        "order_id", time("order_estimated_delivery_date").cast("date").alias("day"), time("order_delivered_customer_date").alias("arrived"),
        time("order_purchase_timestamp").alias("purchased"),
    ).groupBy("order_id").agg(
        F.collect_set("day").alias("days"), F.max(F.col("arrived").isNotNull()).alias("delivered"), F.max("purchased").alias("purchased")
    )


class OverdueOrders:
    """``foreachBatch`` handler that reports overdue orders and withdraws reports.

    * ``known/batch=N/month=YYYY-MM`` holds each touched order once for every
      estimated day it ever had, with its latest day and delivery.  Whoever reads
      one day thus also learns which of its orders have moved on.
    * ``clock/batch=N`` holds the latest purchase time received so far.
    * ``reports/batch=N`` holds what the batch changed: an order reported
      (``overdue`` true) or withdrawn (false).

    A batch that runs again after a restart replaces its own folders and reads only
    those of earlier batches, so no report is lost or repeated.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        path = f"{self.root}/{table}"
        if not exists(self.spark, f"{path}/batch=*"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _known(self) -> DataFrame:
        return self._read("known", "order_id string, day date, latest date, delivered boolean, batch long, month string")

    def _clock(self, batch_id: int):
        """The latest purchase day before a batch, null at the start."""
        return self._read("clock", "at timestamp_ntz, batch long").where(F.col("batch") < batch_id).agg(F.max("at").cast("date")).first()[0]

    @staticmethod
    def _open(known: DataFrame, clock) -> DataFrame:
        """(order_id, day) of the orders whose estimated day has passed at ``clock`` by their latest known state."""
        state = known.groupBy("order_id", "day").agg(F.max_by(F.struct("latest", "delivered"), "batch").alias("now"))
        late = ~F.col("now.delivered") & (F.col("now.latest") == F.col("day")) & (F.col("day") < F.lit(clock).cast("date"))
        return state.where(late).select("order_id", "day")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._merge(batch, batch_id)
        finally:
            batch.unpersist()

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        before = self._clock(batch_id)
        batch.agg(F.max("purchased").alias("at")).write.mode("overwrite").parquet(f"{self.root}/clock/batch={batch_id}")
        now = self._clock(batch_id + 1)
        states = batch.select("order_id", F.explode("days").alias("day"), F.array_max("days").alias("latest"), "delivered")
        own = f"{self.root}/known/batch={batch_id}"
        states.withColumn("month", F.date_format("day", "yyyy-MM")).repartition("month").write.mode("overwrite").partitionBy("month").parquet(own)
        # Days whose reports can change: those of touched orders, and those that the clock has passed.
        touched = states.select("day").distinct()
        if now is not None:
            passed = self._known().where((F.col("batch") <= batch_id) & (F.col("day") < F.lit(now)))
            if before is not None:
                passed = passed.where((F.col("day") >= F.lit(before)) & (F.col("month") >= f"{before:%Y-%m}"))
            touched = touched.union(passed.select("day")).distinct()
        touched = touched.where(F.col("day") < F.lit(now).cast("date")).checkpoint()
        months = [r[0] for r in touched.select(F.date_format("day", "yyyy-MM")).distinct().collect()]
        known = self._known().where(F.col("month").isin(months) & (F.col("batch") <= batch_id)).join(F.broadcast(touched), "day", "left_semi")
        was, is_now = self._open(known.where(F.col("batch") < batch_id), before), self._open(known, now)
        keys = ["order_id", "day"]
        changes = is_now.join(was, keys, "left_anti").withColumn("overdue", F.lit(True)).unionByName(
            was.join(is_now, keys, "left_anti").withColumn("overdue", F.lit(False))
        )
        changes.write.mode("overwrite").parquet(f"{self.root}/reports/batch={batch_id}")

    def reports(self) -> DataFrame:
        """Every report and withdrawal so far, with the batch that made it."""
        return self._read("reports", "order_id string, day date, overdue boolean, batch long")

    def result(self) -> DataFrame:
        """The orders that are overdue now: those whose last report was not withdrawn."""
        clock = self._clock(2**62)
        last = self.reports().groupBy("order_id", "day").agg(F.max_by("overdue", "batch").alias("overdue"))
        return last.where("overdue").select("order_id", F.col("day").alias("estimated_day"), F.datediff(F.lit(clock).cast("date"), "day").alias("days_overdue"))
