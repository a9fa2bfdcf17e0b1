"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate, its target share over its present
share.  A document's number of copies is drawn from the Poisson distribution of
that mean by inverting it at a hash of the document, so the draw is the same in
every run and on every executor.  Copies are exploded and shuffled globally.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import column, small_side


def tempered_weights(docs: DataFrame, source_col: str, exponent: float = 0.5) -> DataFrame:
    """(source, weight) with weights in proportion to each source's document count to the power `exponent`.

    An exponent of 1 keeps the present mix; 0 gives every source the same weight.
    """
    counts = docs.groupBy(column(docs, source_col).cast("string").alias("source")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("source", F.pow("n", F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, source_col: str, weights: DataFrame) -> DataFrame:
    """(source, rate, chances): mean copies per document, and the distribution of the number of copies.

    Rates leave the expected number of documents unchanged.  `chances` lists the
    probability of at most 0, 1, 2 ... copies.  A source without a weight, or
    with one that is not positive, has a rate of 0.
    """
    counts = docs.groupBy(column(docs, source_col).cast("string").alias("source")).agg(F.count(F.lit(1)).alias("n"))
    known = counts.join(weights, counts.source.eqNullSafe(weights.source), "left").select(
        counts.source, "n", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")
    )
    total = known.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight")).first()
    rate = F.try_divide(F.col("weight") * F.lit(total["n"]), F.col("n") * F.lit(total["weight"]))
    rates = known.select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))
    # Probabilities come from their logarithms, so large rates do not underflow; the tail beyond is below 1e-15.
    most = (F.col("rate") + 12 * F.sqrt("rate") + 20).cast("int")
    step = lambda s, k: F.struct(
        (s["log"] + F.log(F.col("rate") / k)).alias("log"),
        (s["sum"] + F.exp(s["log"] + F.log(F.col("rate") / k))).alias("sum"),
        F.concat(s["chances"], F.array(s["sum"] + F.exp(s["log"] + F.log(F.col("rate") / k)))).alias("chances"),
    )
    start = F.struct((-F.col("rate")).alias("log"), F.exp(-F.col("rate")).alias("sum"), F.array(F.exp(-F.col("rate"))).alias("chances"))
    chances = F.aggregate(F.sequence(F.lit(1), most), start, step, lambda s: s["chances"])
    return rates.select("source", "rate", F.when(F.col("rate") > 0, chances).otherwise(F.array(F.lit(1.0))).alias("chances"))


def mix_sources(docs: DataFrame, id_col: str, source_col: str, weights: DataFrame, seed: int = 0) -> DataFrame:
    """The documents repeated to the target mix, in random order, with their `copy` number from 1 on.

    `weights` has one row per `source` with its `weight`.  Documents without a
    source are a source of their own, of weight 0 unless the table lists it.
    Repeated rows draw the same number of copies.  A document without an id draws
    by the whole of its row.  If the table has a column `copy`, that stays as it is
    and the number's name gets an underscore more.
    """
    names, number = docs.columns, "copy"
    while number in names:
        number += "_"
    row = F.struct(*[column(docs, c) for c in names])
    packed = docs.select(
        row.alias("row"), column(docs, source_col).cast("string").alias("source"), F.coalesce(column(docs, id_col).cast("string"), F.to_json(row)).alias("id")
    )
    rates = repetition_rates(docs, source_col, weights).checkpoint()
    rates = small_side(rates.withColumnRenamed("source", "of_source"))
    # 53 hash bits as a number from 0 to 1.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("copies"), "id"), 11) / F.lit(float(1 << 53))
    copies = F.size(F.filter("chances", lambda chance: chance <= F.col("draw")))
    repeated = (
        packed.withColumn("draw", draw)
        .join(rates, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("copies", copies)
        .where("copies > 0")
        .select("row", "id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    )
    place = F.xxhash64(F.lit(seed), F.lit("place"), "id", "copy")
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shuffled = repeated.withColumn("place", place).repartition(spread, "place").sortWithinPartitions("place")
    return shuffled.select(*[F.col("row").getField(c).alias(c) for c in names], F.col("copy").alias(number))
