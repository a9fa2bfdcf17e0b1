"""Order lines stored so that one seller, one product or one week is found in few files.

Rows are placed along a Z-order curve: sellers, products and days are each cut into
ranges of about equal numbers of rows, and the bits of the three range numbers are
interleaved.  A file then covers a small range of every column, and Parquet's
statistics let Spark skip the files and row groups that a filter rules out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import slicing as S

LOOKUPS = {"seller": "seller_id", "product": "product_id", "week": S.DAY}
#: Bits of each column's range number.
BITS = 4
#: A table has at least so many files, and a file at most so many rows.
LEAST_FILES, FILE_ROWS = 256, 2_000_000


def _number(lines: DataFrame, column: str) -> Column:
    """A number in the order of the column; texts by their first seven bytes."""
    kind = lines.schema[column].dataType.simpleString()
    if kind == "string":
        return F.conv(F.rpad(F.hex(F.substring(F.encode(column, "utf-8"), 1, 7)), 14, "0"), 16, 10).cast("long")
    return F.unix_date(column).cast("long") if kind == "date" else F.col(column).cast("long")


def write_lines(lines: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with all lines, in Z-order."""
    numbers = {c: _number(lines, c) for c in LOOKUPS.values()}
    steps = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    seen = lines.agg(F.count(F.lit(1)).alias("rows"), *[F.percentile_approx(n, steps, 10_000).alias(c) for c, n in numbers.items()]).first()
    place = F.lit(0)
    for k, (c, n) in enumerate(numbers.items()):
        range_number = sum(((n > cut).cast("int") for cut in seen[c] or []), F.lit(0))
        for bit in range(BITS):
            place = place + F.shiftleft(F.shiftright(range_number, bit).bitwiseAND(1), bit * len(numbers) + k)
    files = max(LEAST_FILES, -(-seen["rows"] // FILE_ROWS))
    # Equal places may hold many rows; the order id spreads them over files.
    placed = lines.withColumn("_place", place).repartitionByRange(files, "_place", "seller_id", "product_id", "order_id")
    placed.sortWithinPartitions("_place", "seller_id").drop("_place").write.mode("overwrite").parquet(path)


def _pieces(lines: DataFrame, piece: Column) -> DataFrame:
    """The number of rows and the least and greatest values of each stored piece, as Parquet's statistics have them."""
    ends = [f(c).alias(f"{name}_{c}") for c in LOOKUPS.values() for name, f in (("min", F.min), ("max", F.max))]
    return lines.groupBy(piece.alias("piece")).agg(F.count(F.lit(1)).alias("n"), *ends)


def busiest_lookups(spark: SparkSession, path: str) -> DataFrame:
    """The seller, product and week with the most lines: how many, and the share of the table read to find them.

    ``day_layout_share`` is that share if the lines were stored by purchase day.
    """
    stored = spark.read.parquet(path)
    layouts = {"read_share": _pieces(stored, F.col("_metadata.file_path")).checkpoint(), "day_layout_share": _pieces(stored, F.col(S.DAY)).checkpoint()}
    found = []
    for name, column in LOOKUPS.items():
        value = F.trunc(column, "week") if name == "week" else F.col(column)
        top = stored.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n")).where("value is not null").orderBy(F.desc("n"), "value").limit(1).first()
        if top is None:
            continue
        first = F.lit(top["value"])
        last = F.date_add(first, 6) if name == "week" else first
        read = F.sum(F.when((F.col(f"min_{column}") <= last) & (F.col(f"max_{column}") >= first), F.col("n")).otherwise(0)) / F.sum("n")
        shares = [pieces.agg(read).first()[0] for pieces in layouts.values()]
        lines = stored.where(F.col(column).between(first, last)).count()
        found.append((name, str(top["value"]), lines, *shares))
    return spark.createDataFrame(found, "lookup string, value string, line_count bigint, read_share double, day_layout_share double")
