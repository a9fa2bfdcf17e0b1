"""Turn CSV exports of unknown schema into typed tables.

A column gets the narrowest type that brings back every value as it was written:
``boolean``, ``bigint``, ``double`` or else ``string``.  Codes with leading zeros,
whole numbers too long for a double, dates and times stay text.  All values are looked at, never a sample.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.csv import csv_scan, has_quoted_line_breaks
from .together import run_together

_WHOLE = r"\A(0|-?[1-9][0-9]*)\z"
_NUMBER = r"\A-?((0|[1-9][0-9]*)(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

REPORT = "table_name string, column_name string, column_type string, row_count bigint, null_count bigint, char_count bigint"


def _exact_as_double(value: Column) -> Column:
    """Whether a double holds every digit of a whole number: beyond 53 bits, the lower ones must be zero."""
    whole = F.abs(value.try_cast("decimal(38,0)"))
    beyond = F.greatest(F.floor(F.log2(whole.cast("double"))) - 52, F.lit(0))
    return F.coalesce((whole < 2**53) | (whole % F.pow(F.lit(2.0), beyond).cast("decimal(38,0)") == 0), F.lit(False))


def _fits(value: Column) -> dict[str, Column]:
    """Whether a text can be kept as each type, narrowest first."""
    return {
        "boolean": F.lower(value).isin("true", "false"),
        "bigint": value.rlike(_WHOLE) & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(_NUMBER) & (~value.rlike(_WHOLE) | _exact_as_double(value)),
    }


def profile_columns(texts: DataFrame) -> list[tuple[str, str, int, int, int | None]]:
    """(column, type, rows, nulls, characters) of every column of a table of texts, in one pass.

    Characters are counted for string columns only.  A column without values is a string.
    """
    columns = [F.col("`" + c.replace("`", "``") + "`") for c in texts.columns]
    row = texts.agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(
            F.count(c).alias("values"), F.coalesce(F.sum(F.length(c)), F.lit(0)).alias("characters"),
            *[F.coalesce(F.bool_and(F.when(c.isNotNull(), fits)), F.lit(False)).alias(kind) for kind, fits in _fits(c).items()],
        ).alias(f"column{i}")
        for i, c in enumerate(columns)
    ]).first()
    out = []
    for name, seen in zip(texts.columns, row[1:], strict=True):
        kind = next((k for k in ("boolean", "bigint", "double") if seen[k]), "string")
        out.append((name, kind, row.rows, row.rows - seen["values"], seen.characters if kind == "string" else None))
    return out


def import_csv_exports(spark: SparkSession, source_root: str, tables: Iterable[str], target_root: str) -> DataFrame:
    """Write each ``{source_root}/{table}.csv`` as a typed ``{target_root}/{table}.parquet``.

    Every job can read the target folder.  Returns the type, rows, nulls and
    characters of each column.  Only files with line breaks inside values are
    read unsplit.
    """
    def load(table: str) -> list[tuple]:
        path = f"{source_root.rstrip('/')}/{table}.csv"
        texts = csv_scan(spark, path, multiline=has_quoted_line_breaks(spark, path))
        profile = profile_columns(texts)
        typed = texts.select(*[
            F.col("`" + name.replace("`", "``") + "`").cast(kind).alias(name) for name, kind, *_ in profile
        ])
        typed.write.mode("overwrite").parquet(f"{target_root.rstrip('/')}/{table}.parquet")
        return [(table, *column) for column in profile]

    found = run_together(spark, load, tables)
    return spark.createDataFrame([column for table in found for column in table], REPORT)
