"""Integrity rules as DataFrame operators that return the violating rows.

A database would reject an offending statement; here each rule is a query over
a whole table.  Key rules count each key once with a map-side pre-aggregate and
join the (usually small) set of repeated keys back, so a key holding a large
share of the rows is never gathered into one window partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import conversions as C


def _cols(df: DataFrame, names: Sequence[str]):
    return [F.col(f"`{n}`") for n in names]


def _per_column(df: DataFrame, keep: Sequence[str], cases: Sequence[tuple[str, object]], value_name: str | None):
    """Explode ``(column_name[, value])`` for each case whose flag holds: one row per row and failing column."""
    structs = []
    for name, flag, value in cases:
        fields = [F.lit(name).alias("column_name")]
        if value_name:
            fields.append(value.alias(value_name))
        structs.append(F.when(flag, F.struct(*fields)))
    hits = F.filter(F.array(*structs), lambda s: s.isNotNull())
    out = df.select(*_cols(df, keep), F.explode(hits).alias("_hit"))
    extra = [F.col("_hit.column_name").alias("column_name")]
    if value_name:
        extra.append(F.col(f"_hit.{value_name}").alias(value_name))
    return out.select(*_cols(out, keep), *extra)


def check_not_null(df: DataFrame, required: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per row and required column holding null: ``keep`` columns plus ``column_name``."""
    return _per_column(df, keep, [(c, F.col(c).isNull(), None) for c in required], None)


def key_occurrences(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` rows with ``_occ``: the number of rows sharing all key values when that is more than one.

    ``_occ`` is null for keys that occur once and for rows with a null key part.

    Only repeated keys are joined back, so the join side is the (small) set of
    duplicates and adaptive execution can broadcast it.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    counts = df.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_occ")).where(F.col("_occ") > 1)
    renamed = counts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_occ")
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"_k_{k}")
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "left").drop(*[f"_k_{k}" for k in keys])


def check_primary_key(df: DataFrame, keys: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rows whose key is null or shared with another row, with ``occurrences``.

    Every row of a repeated key violates, exact copies included.
    """
    occ = key_occurrences(df, keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return occ.where(null_key | F.col("_occ").isNotNull()).select(
        *_cols(occ, keep), F.col("_occ").cast("long").alias("occurrences")
    )


def check_unique(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """Rows whose non-null value occurs in another row too, with ``occurrences``; nulls pass."""
    occ = key_occurrences(df, [column])
    return occ.where(F.col("_occ").isNotNull()).select(*_cols(occ, keep), F.col("_occ").cast("long").alias("occurrences"))


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null value equals no parent key; null passes."""
    keys = parent.select(F.col(parent_key).alias("_parent_key"))
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def check_lowercase(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per row and column whose text differs from its lower-case form: ``column_name``, ``value``."""
    cases = [(c, F.coalesce(F.col(c) != F.lower(F.col(c)), F.lit(False)), F.col(c)) for c in columns]
    return _per_column(df, keep, cases, "value")


def check_max_length(df: DataFrame, column: str, n: int, keep: Sequence[str]) -> DataFrame:
    """Rows whose text exceeds ``n`` characters after dropping trailing spaces, with ``text_length``."""
    return df.where(C.varchar_too_long(F.col(column), n)).select(
        *_cols(df, keep), F.length(F.rtrim(F.col(column))).cast("int").alias("text_length")
    )


def check_non_negative(df: DataFrame, kinds: Mapping[str, str], keep: Sequence[str]) -> DataFrame:
    """One row per row and column below zero after conversion to its declared type.

    ``kinds`` maps columns to ``'int'`` or ``'money'``; the reported ``value`` is
    the original number.
    """
    cases = []
    for c, kind in kinds.items():
        converted = C.convert(F.col(c), kind, df.schema[c].dataType)
        cases.append((c, F.coalesce(converted < 0, F.lit(False)), F.col(c).cast("double")))
    return _per_column(df, keep, cases, "value")


def check_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows whose value lies outside ``[low, high]``; nulls pass."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).between(low, high))


def conform_types(df: DataFrame, kinds: Mapping[str, str], keep: Sequence[str]) -> DataFrame:
    """One row per row and column whose non-null value does not convert: ``column_name``, ``bad_value``."""
    cases = [
        (c, C.type_violation(F.col(c), kind, df.schema[c].dataType), F.col(c).cast("string"))
        for c, kind in kinds.items()
    ]
    return _per_column(df, keep, cases, "bad_value")
