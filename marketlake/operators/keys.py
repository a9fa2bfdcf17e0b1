"""Generated integer keys for rows that have none, without a global window.

Rows are range-partitioned and sorted on an order key, numbered within each
partition, and shifted by the running count of the partitions before them.  The
numbered rows are checkpointed once (to the session's checkpoint folder), so
sizes and positions come from the same partitioning.  The
offsets table has one row per partition, a size bound that does not grow with
the data, so it is broadcast.  Ids are therefore the rank of each row in the
order key, counted from one past the largest existing id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33


def assign_surrogate_keys(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str],
    start_after: int | DataFrame = 0,
    partitions: int | None = None,
    dealt_out: bool = False,
) -> DataFrame:
    """Add ``id_col`` numbering the rows 1.. (after ``start_after``) in ``order_by`` order.

    ``start_after`` is the largest id already in use, or a DataFrame with one
    column holding the existing ids (its maximum is used; 0 when empty).
    ``order_by`` should make rows distinct for the numbering to be reproducible.
    ``dealt_out`` says that the rows are already range-partitioned on its first column.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = (df if dealt_out else df.repartitionByRange(n, *order)).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    )
    # Range bounds come from sampling, so the partition sizes and the positions
    # must be read from one materialised copy; a reliable checkpoint also keeps
    # the numbering fixed if an executor is lost later.
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    if isinstance(start_after, DataFrame):
        start_after = start_after.agg(F.max(start_after.columns[0])).first()[0] or 0
    shift = F.lit(int(start_after))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    ident = (shift + F.col("_offset") + F.col("_pos") + F.lit(1)).cast("int")
    return numbered.select(ident.alias(id_col), *[F.col(f"`{c}`") for c in df.columns])
