"""A job template: read, transform and write steps run in order, failing loudly.

Subclasses fill in the three steps, passing named DataFrames along; nothing is
computed until ``write`` runs an action.  Any error propagates to the caller
instead of being printed and swallowed, so a scheduler sees the failure.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ..sources import exports as X
from ..sources import lake
from . import sales


class Job:
    """Base class: override :meth:`read`, :meth:`transform` and :meth:`write`.

    :meth:`tables` reads named exports and :meth:`save` writes a dataset, flat or
    as one slice per purchase day.
    """

    def __init__(self, spark: SparkSession, source_root: str = "", root: str = ""):
        self.spark, self.source_root, self.root = spark, source_root, root

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """The named exports of the source folder."""
        return X.read_exports(self.spark, self.source_root, names)

    def save(self, df: DataFrame, dataset: str, by_day: bool = False) -> DataFrame:
        """Replace a dataset below the lake root and return it as stored."""
        if not by_day:
            return self.spark.read.schema(df.schema).parquet(lake.write_snapshot(df, f"{self.root}/{dataset}"))
        lake.write_daily_dataset(df, self.root, dataset)
        return lake.read_daily_dataset(self.spark, self.root, dataset, df.schema).select(*df.columns)

    def read(self) -> Mapping[str, DataFrame]:
        raise NotImplementedError

    def transform(self, inputs: Mapping[str, DataFrame]) -> DataFrame:
        raise NotImplementedError

    def write(self, result: DataFrame) -> DataFrame:
        raise NotImplementedError

    def run(self) -> DataFrame:
        """Run the three steps in order and return what ``write`` returns."""
        return self.write(self.transform(self.read()))


class SellerDailySales(Job):
    """Sales of each seller on each purchase day, stored as one slice per day."""

    def read(self):
        return self.tables("shop_orders", "order_items")

    def transform(self, inputs):
        return sales.seller_daily_sales(inputs["shop_orders"], inputs["order_items"])

    def write(self, result):
        return self.save(result, "seller-daily-sales", by_day=True)
