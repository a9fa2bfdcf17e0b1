"""Versioned state tables for ``foreachBatch`` jobs.

State after batch N is written to ``{path}/v={N}``, computed from the newest
version before N and batch N's rows.  A batch that is replayed after a restart
therefore recomputes and overwrites the same version, so its effect is applied
exactly once, and the write never reads the folder it replaces.  Versions that no
replay can need any more are removed by the run that wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._written: list[int] = []

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v="):
                done = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
                if fs.exists(done):
                    out.append(int(name[2:]))
        return sorted(out)

    def before(self, batch_id: int) -> DataFrame:
        """The newest committed state older than ``batch_id`` (empty when none)."""
        older = [v for v in self._versions() if v < batch_id]
        if not older:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={older[-1]}")

    def latest(self) -> DataFrame:
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={versions[-1]}")

    def commit(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the state of ``batch_id`` and return it as committed."""
        target = f"{self.path}/v={batch_id}"
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(target)
        # A replay of this batch starts from the version before it, so that one stays.
        older = sorted(v for v in self._written if v < batch_id)
        for old in older[:-1]:
            self._remove(old)
        self._written = [*older[-1:], batch_id]
        return self.spark.read.schema(self.schema).parquet(target)

    def _remove(self, version: int) -> None:
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/v={version}")
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
