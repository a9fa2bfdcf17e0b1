"""Streaming reads of the raw exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.exports import EXPORT_SCHEMAS, conform_export
from ..sources.files import exists


#: Session setting bounding how many export files one micro-batch takes.
MAX_FILES_CONF = "marketlake.stream.maxFilesPerTrigger"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_export(spark: SparkSession, source_root: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an export as a stream of files, bound by column name.

    ``{source_root}/{table}.parquet`` may be a folder that files keep arriving in,
    or a single file, which is then picked out of ``source_root``.  Columns beyond
    the declared ones pass through if the files present at the start have them.
    """
    path = f"{source_root.rstrip('/')}/{table}.parquet"
    arrived = _is_file(spark, path) or exists(spark, f"{path}/*.parquet")
    reader = spark.readStream.schema(spark.read.parquet(path).schema if arrived else EXPORT_SCHEMAS[table])
    if max_files_per_trigger is None:
        setting = spark.conf.get(MAX_FILES_CONF, None)
        max_files_per_trigger = int(setting) if setting else None
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = source_root
    return conform_export(reader.parquet(path), table)
