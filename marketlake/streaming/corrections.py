"""Streaming jobs whose earlier output changes when late or back-dated rows arrive.

Each runs ``foreachBatch`` over dated facts produced by a stream-stream join and
keeps small versioned state (one row per key, or per day), never the facts
themselves:

* :class:`FirstDaySellers` keeps each seller's first selling day and the number
  of lines sold that day, and rewrites only the day folders whose sellers moved
  or gained lines.
* :class:`EntityCounts` keeps order rows per day and the first day of every
  customer, seller and product, and rewrites the (one row per day) dashboard.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import slicing as S
from ..sources import lake
from .state import VersionedTable

DAY = S.DAY


def _merge_first_days(prev: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Merge ``(key, first_day, lines)`` state with a batch of ``(key, purchase_date)`` facts.

    The first day only ever moves earlier; ``lines`` counts the facts on it.
    """
    per_day = batch.where(F.col(key).isNotNull()).groupBy(key, DAY).agg(F.count(F.lit(1)).alias("_n"))
    firsts = per_day.groupBy(key).agg(F.min(DAY).alias("_bfirst"))
    bagg = per_day.join(firsts, [key], "inner").where(F.col(DAY) == F.col("_bfirst")).select(
        key, "_bfirst", F.col("_n").alias("_blines")
    )
    merged = prev.join(bagg, [key], "full_outer")
    new_first = F.least(F.col("first_day"), F.col("_bfirst"))
    lines = (
        F.when(F.col("first_day") == new_first, F.col("lines")).otherwise(F.lit(0))
        + F.when(F.col("_bfirst") == new_first, F.col("_blines")).otherwise(F.lit(0))
    )
    return merged.select(key, new_first.alias("first_day"), lines.cast("long").alias("lines"))


class FirstDaySellers:
    """``foreachBatch`` handler keeping the sellers dataset current."""

    def __init__(self, spark: SparkSession, merchants: DataFrame, root: str, state_root: str,
                 dataset: str = "sellers", key: str = "seller_id"):
        self.spark, self.merchants, self.root, self.dataset, self.key = spark, merchants, root, dataset, key
        schema = T.StructType([
            T.StructField(key, T.LongType()), T.StructField("first_day", T.DateType()),
            T.StructField("lines", T.LongType()),
        ])
        self.state = VersionedTable(spark, f"{state_root}/first_days", schema)

    @property
    def schema(self) -> T.StructType:
        return T.StructType(list(self.merchants.schema.fields) + [T.StructField(DAY, T.DateType())])

    def rows_for_days(self, state: DataFrame, days: list[_dt.date]) -> DataFrame:
        """Merchant rows of sellers first seen on ``days``, once per first-day line."""
        firsts = state.where(F.col("first_day").isin(days)).select(
            F.col(self.key).alias("_k"), F.col("first_day").alias(DAY), "lines"
        )
        joined = self.merchants.join(firsts, self.merchants[self.key] == F.col("_k"), "inner")
        repeated = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("lines").cast("int"))))
        return repeated.select(*[self.merchants[f"`{c}`"] for c in self.merchants.columns], F.col(DAY))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        prev = self.state.before(batch_id)
        state = self.state.commit(batch_id, _merge_first_days(prev, batch, self.key))
        old = prev.select(F.col(self.key), F.col("first_day").alias("_old_first"), F.col("lines").alias("_old_lines"))
        changed = state.join(old, [self.key], "left").where(
            F.col("_old_first").isNull() | (F.col("first_day") != F.col("_old_first")) | (F.col("lines") != F.col("_old_lines"))
        )
        days = {r[0] for r in changed.select("first_day").union(changed.select("_old_first")).distinct().collect() if r[0]}
        if not days:
            return
        ordered = sorted(days)
        rows = self.rows_for_days(state, ordered)
        lake.overwrite_days(rows, self.root, self.dataset)
        filled = {r[0] for r in rows.select(DAY).distinct().collect()}
        empty = self.spark.createDataFrame([], self.schema)
        for d in ordered:
            if d not in filled:
                lake.overwrite_day_slice(empty, self.root, self.dataset, d)

    def result(self) -> DataFrame:
        return lake.read_daily_dataset(self.spark, self.root, self.dataset, self.schema).select(*self.schema.fieldNames())


def entity_facts(dated: DataFrame, **keys: F.Column) -> DataFrame:
    """``(entity, entity_key, purchase_date)``: one row per dated row and named key."""
    entities = F.array(*[F.struct(F.lit(e).alias("entity"), k.cast("string").alias("entity_key")) for e, k in keys.items()])
    return dated.select(DAY, F.explode(entities).alias("_e")).select("_e.entity", "_e.entity_key", DAY)


class EntityCounts:
    """``foreachBatch`` handler keeping the daily growth dashboard current.

    The input stream carries ``(entity, entity_key, purchase_date)``; entity
    ``'order'`` rows count order rows, the others are first-seen candidates.
    """

    ENTITIES = ("customer", "seller", "product")

    def __init__(self, spark: SparkSession, dims: dict[str, DataFrame], out: str, state_root: str):
        self.spark, self.dims, self.out = spark, dims, out.rstrip("/")
        self.orders = VersionedTable(spark, f"{state_root}/order_rows", T.StructType([
            T.StructField(DAY, T.DateType()), T.StructField("order_rows", T.LongType()),
        ]))
        self.firsts = VersionedTable(spark, f"{state_root}/first_days", T.StructType([
            T.StructField("entity", T.StringType()), T.StructField("entity_key", T.StringType()),
            T.StructField("first_day", T.DateType()),
        ]))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Both aggregates below read the batch; unkept, its join would run twice.
        batch = batch.persist()
        try:
            self._merge(batch, batch_id)
        finally:
            batch.unpersist()

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        orders = batch.where(F.col("entity") == "order").groupBy(DAY).agg(F.count(F.lit(1)).alias("_n"))
        prev_orders = self.orders.before(batch_id)
        order_rows = prev_orders.join(orders, [DAY], "full_outer").select(
            DAY, (F.coalesce("order_rows", F.lit(0)) + F.coalesce("_n", F.lit(0))).alias("order_rows")
        )
        order_rows = self.orders.commit(batch_id, order_rows)
        keys = batch.where((F.col("entity") != "order") & F.col("entity_key").isNotNull()).groupBy(
            "entity", "entity_key"
        ).agg(F.min(DAY).alias("_bfirst"))
        firsts = self.firsts.before(batch_id).join(keys, ["entity", "entity_key"], "full_outer").select(
            "entity", "entity_key", F.least("first_day", "_bfirst").alias("first_day")
        )
        firsts = self.firsts.commit(batch_id, firsts)
        self.dashboard(order_rows, firsts).write.mode("overwrite").parquet(self.out)

    def dashboard(self, order_rows: DataFrame, firsts: DataFrame) -> DataFrame:
        out = order_rows
        for e in self.ENTITIES:
            dim_keys = self.dims[e].select(F.col(self.dims[e].columns[0]).cast("string").alias("entity_key"))
            known = firsts.where(F.col("entity") == e).join(dim_keys, ["entity_key"], "left_semi")
            per_day = known.groupBy(F.col("first_day").alias(DAY)).agg(F.count(F.lit(1)).alias(f"new_{e}s"))
            out = out.join(per_day, [DAY], "left")
        return out.select(
            DAY, F.col("order_rows").cast("long").alias("order_rows"),
            *[F.coalesce(F.col(f"new_{e}s"), F.lit(0)).cast("long").alias(f"new_{e}s") for e in self.ENTITIES],
        )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.out)


class ValidatedOrders:
    """``foreachBatch`` handler routing streamed order rows to the valid table or to quarantine.

    Candidates (distinct order rows) are kept in state partitioned by a hash
    bucket of ``order_id``, so every row of one order lives in one bucket.  Each
    batch re-validates only the buckets it touches, with the batch validator of
    the relational model: a later row sharing an ``order_id`` with an earlier
    valid one withdraws it.  Status codes get serial ids as they first appear.
    """

    COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date")

    def __init__(self, spark: SparkSession, valid_customers: DataFrame, out: str, state_root: str, buckets: int = 64):
        from ..plans import relational as REL

        self.REL = REL
        self.spark, self.customers, self.out, self.buckets = spark, valid_customers, out.rstrip("/"), buckets
        self.state_root = state_root.rstrip("/")
        self.codes = VersionedTable(spark, f"{state_root}/status_codes", T.StructType([
            T.StructField("order_status_type_id", T.IntegerType()),
            T.StructField("order_status_type_code", T.StringType()),
            T.StructField("order_status_type_description", T.StringType()),
        ]))

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("order_id"), F.lit(self.buckets)).cast("int")

    def _candidate_schema(self, batch: DataFrame) -> T.StructType:
        return T.StructType([batch.schema[c] for c in self.COLUMNS] + [T.StructField("bucket", T.IntegerType())])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from ..operators.keys import assign_surrogate_keys

        REL = self.REL
        cands = batch.select(*self.COLUMNS).distinct().withColumn("bucket", self._bucket())
        touched = sorted(r[0] for r in cands.select("bucket").distinct().collect())
        if not touched:
            return
        prev_codes = self.codes.before(batch_id)
        new_codes = (
            cands.where(F.col("order_status").isNotNull())
            .select(F.col("order_status").alias("order_status_type_code")).distinct()
            .join(prev_codes, ["order_status_type_code"], "left_anti")
        )
        base = prev_codes.agg(F.max("order_status_type_id")).first()[0] or 0
        numbered = assign_surrogate_keys(new_codes, "order_status_type_id", ["order_status_type_code"], start_after=base)
        codes = self.codes.commit(batch_id, prev_codes.unionByName(
            numbered.withColumn("order_status_type_description", F.lit(None).cast("string")), allowMissingColumns=True
        ))

        state_path = f"{self.state_root}/candidates"
        schema = self._candidate_schema(cands)
        known = self._read_buckets(state_path, schema, touched)
        merged = known.unionByName(cands).distinct().checkpoint(eager=True)
        self._write_buckets(merged, state_path, touched, schema)

        status_contract = REL.CONTRACTS["order_status_type"]
        valid_codes = REL.valid_rows(REL.check(status_contract, codes, {}), status_contract)
        orders = merged.join(
            codes.select(F.col("order_status_type_code").alias("_code"), F.col("order_status_type_id").alias("status_id")),
            F.col("order_status") == F.col("_code"), "left",
        ).select(
            "order_id", "customer_id", "status_id",
            F.col("order_purchase_timestamp").alias("purchase_timestamp"),
            F.col("order_estimated_delivery_date").alias("estimated_delivery_date"),
            "bucket",
        )
        contract = REL.CONTRACTS["orders"]
        checked = REL.check(contract, orders.drop("bucket"), {"customer": self.customers, "order_status_type": valid_codes})
        checked = checked.withColumn("bucket", F.pmod(F.xxhash64(F.col("source.order_id")), F.lit(self.buckets)).cast("int"))
        checked = checked.checkpoint(eager=True)
        valid = checked.where(F.size("failed_rules") == 0).select(*[c.name for c in contract.columns], "bucket")
        rejected = checked.where(F.size("failed_rules") > 0).select("source.*", "failed_rules", "bucket")
        valid_schema = T.StructType(list(contract.schema.fields) + [T.StructField("bucket", T.IntegerType())])
        self._write_buckets(valid, f"{self.out}/valid", touched, valid_schema)
        self._write_buckets(rejected, f"{self.out}/quarantine", touched, T.StructType(
            [T.StructField(f.name, f.dataType) for f in orders.drop("bucket").schema.fields]
            + [T.StructField("failed_rules", T.ArrayType(T.StringType())), T.StructField("bucket", T.IntegerType())]
        ))

    def _read_buckets(self, path: str, schema: T.StructType, buckets: list[int]) -> DataFrame:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        if not p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).where(F.col("bucket").isin(buckets))

    def _write_buckets(self, df: DataFrame, path: str, buckets: list[int], schema: T.StructType) -> None:
        """Replace exactly the given bucket folders: dynamic overwrite, plus empty folders for buckets without rows."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)
        filled = {r[0] for r in self.spark.read.schema(schema).parquet(path).where(F.col("bucket").isin(buckets))
                  .select("bucket").distinct().collect()}
        have_rows = {r[0] for r in df.select("bucket").distinct().collect()}
        empty = self.spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != "bucket"]))
        for b in buckets:
            if b not in have_rows and b in filled:
                empty.write.mode("overwrite").parquet(f"{path}/bucket={b}")

    def result(self, contract_columns) -> DataFrame:
        path = f"{self.out}/valid"
        return self.spark.read.parquet(path).select(*contract_columns)
