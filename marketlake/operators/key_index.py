"""Key and reference checks of new rows against stored key counts.

A full check counts every key of a table again.  A :class:`KeyIndex` keeps what
such a check learns: how often each key occurs, the keys of the parent tables,
and the violations found so far.  A later batch then reads only those buckets of
the index that its own keys fall into, never the stored rows.

Every load adds folders of its own (``load=N``), so earlier ones are never
rewritten.  A load counts once its violations are committed; one that stopped
before is written again under the same number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.files import committed

#: Violating rows of one key that are listed together.
_SLICE = 10_000


class KeyIndex:
    """The known keys of one table and of the tables it refers to.

    ``references`` maps columns of the table to the name under which the keys of
    their parent are known.  ``buckets`` should grow with the number of keys, so
    that a bucket stays well below the memory of a task.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], references: Mapping[str, str], buckets: int = 64):
        self.spark, self.root, self.key, self.references, self.buckets = spark, root.rstrip("/"), list(key), dict(references), buckets

    def _bucket(self, *columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(self.buckets)).cast("int")

    def _write(self, keys: DataFrame, path: str) -> None:
        columns = [c for c in keys.columns if c != "n"]
        keys.withColumn("bucket", self._bucket(*columns)).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)

    def _stored(self, path: str, keys: DataFrame) -> DataFrame:
        """Stored keys, with the types of the given ones; a load without rows has left no file to tell them."""
        schema = T.StructType([*keys.schema, *[T.StructField(c, T.LongType()) for c in ("n", "bucket", "load")]])
        return self.spark.read.schema(schema).parquet(path)

    def _touched(self, path: str, keys: DataFrame) -> DataFrame:
        """The stored keys in the buckets that the given ones fall into; at most one number per bucket is collected."""
        buckets = [r[0] for r in keys.select(self._bucket(*keys.columns)).distinct().collect()]
        return self._stored(path, keys).where(F.col("bucket").isin(buckets))

    def _loads(self) -> int:
        load = 0
        while committed(self.spark, f"{self.root}/violations/load={load}"):
            load += 1
        return load

    def know(self, parent: str, keys: DataFrame) -> None:
        """Replace the known keys of a parent table by the first column of ``keys``; nulls are no keys."""
        known = keys.select(F.col(keys.columns[0]).alias("value")).where("value is not null").distinct()
        self._write(known, f"{self.root}/parents/{parent}")

    def add(self, rows: DataFrame) -> None:
        """Check new rows, then count their keys among the known ones."""
        load = self._loads()
        own = f"{self.root}/keys/load={load}"
        self._write(rows.groupBy(*self.key).agg(F.count(F.lit(1)).alias("n")), own)
        broken = self._repeated(self._stored(own, rows.select(*self.key)).select(*self.key, "n"), load)
        for column, parent in self.references.items():
            broken = broken.unionByName(self._orphans(rows, column, parent))
        broken.write.mode("overwrite").parquet(f"{self.root}/violations/load={load}")

    def _repeated(self, added: DataFrame, load: int) -> DataFrame:
        """Rows that break the key rule since this load: new rows, and a stored row whose key comes again."""
        before = F.lit(0)
        if load:
            known = self._touched(f"{self.root}/keys", added.select(*self.key)).where(F.col("load") < load)
            known = known.groupBy(*self.key).agg(F.sum("n").alias("before"))
            added = added.join(known, self.key, "left")
            before = F.coalesce("before", F.lit(0))
        no_key = F.greatest(*[F.col(k).isNull() for k in self.key], F.lit(False))
        lines = F.when(no_key | (before > 1), F.col("n")).when(before + F.col("n") > 1, before + F.col("n"))
        return added.select(F.lit("key").alias("rule"), *self.key, lines.alias("lines")).where("lines is not null")

    def _orphans(self, rows: DataFrame, column: str, parent: str) -> DataFrame:
        """New rows whose value of ``column`` is no key of its parent."""
        values = rows.select(F.col(column).alias("value")).where("value is not null").distinct()
        path = f"{self.root}/parents/{parent}"
        missing = values.join(self._touched(path, values), "value", "left_anti")
        orphans = rows.join(missing, F.col(column) == F.col("value"), "left_semi")
        return orphans.groupBy(*self.key).agg(F.count(F.lit(1)).alias("lines")).select(F.lit(column).alias("rule"), *self.key, "lines")

    def violations(self) -> DataFrame:
        """One row per stored row and rule it breaks: ``rule``, the key, and ``is_new``, whether the last load broke it."""
        last = self._loads() - 1
        found = self.spark.read.parquet(f"{self.root}/violations").where(F.col("load") <= last)
        slices = found.select("*", F.explode(F.sequence(F.lit(0), F.expr(f"(lines - 1) div {_SLICE}"))).alias("slice")).hint("rebalance")
        size = F.least(F.lit(_SLICE), F.col("lines") - F.col("slice") * _SLICE).cast("int")
        return slices.select("rule", *self.key, (F.col("load") == last).alias("is_new"), F.explode(F.array_repeat(F.lit(0), size)).alias("row")).drop("row")
