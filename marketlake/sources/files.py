"""File-system questions that need no Spark job."""

from __future__ import annotations

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder of that name or pattern exists, on any file system Spark can reach."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return found is not None and len(found) > 0


def committed(spark: SparkSession, path: str) -> bool:
    """Whether the last write to a folder was committed as a whole."""
    return exists(spark, f"{path}/_SUCCESS")


def commit_time(spark: SparkSession, path: str) -> int:
    """When the last write to a folder was committed as a whole, in milliseconds; 0 if it was not."""
    if not committed(spark, path):
        return 0
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).getModificationTime()
