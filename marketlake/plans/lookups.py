"""Undated lookup snapshots: the category translation and the geolocation table.

Both exports are copied unchanged (all columns, repeats kept, nothing cast) and
each rerun replaces the previous snapshot.  With ``flat=True`` a snapshot sits
directly under the lake root as ``{dataset}.parquet`` instead of in a folder of
its own.  Neither copy shuffles: each is a scan followed by a write.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import lake

#: Snapshot dataset name for each lookup export.
LOOKUPS = {
    "ref-product-category-name-translation": "category_names",
    "ref-geolocation": "geo_points",
}


def snapshot_path(root: str, dataset: str, flat: bool = False) -> str:
    root = root.rstrip("/")
    return f"{root}/{dataset}.parquet" if flat else f"{root}/{dataset}"


def publish_lookups(spark: SparkSession, sources: Mapping[str, DataFrame], root: str, flat: bool = False) -> DataFrame:
    """Write both snapshots and return ``(dataset, row_count)`` counted from the written files."""
    counts = []
    for dataset, table in LOOKUPS.items():
        path = lake.write_snapshot(sources[table], snapshot_path(root, dataset, flat))
        counts.append(
            spark.read.schema(sources[table].schema).parquet(path).select()
            .groupBy().count().select(F.lit(dataset).alias("dataset"), F.col("count").alias("row_count"))
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
