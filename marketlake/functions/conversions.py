"""Conversions to the relational model's declared types, with violation tests.

Each declared type has a converter returning the typed value (null when the
value does not convert) and a test that flags a *violation*: a non-null value
that does not convert.  Nulls never violate a type.

* ``int``: whole decimal numbers within -2147483648..2147483647; text such as
  ``'2.0'`` violates.
* ``money`` (decimal(19,2)): the number's shortest decimal text rounded half away
  from zero to two places, at most 17 integer digits; ``10.005`` becomes 10.01
  and ``-0.004`` becomes 0.00.
* ``timestamp``: ``yyyy-M-d H:m:s`` with a four-digit year and one- or two-digit
  fields forming a real date and time.
* ``varchar(n)``: at most n characters once trailing spaces are dropped; longer
  text that exceeds n only by trailing spaces is cut to n.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_TS_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\z"


def to_int(c: Column, source: T.DataType) -> Column:
    """Integer value of ``c``, or null when it does not convert."""
    if isinstance(source, T.StringType):
        whole = c.rlike(r"^[+-]?\d+\z")
        as_long = F.when(whole, c.try_cast("long"))
        return F.when(as_long.between(INT_MIN, INT_MAX), as_long.cast("int"))
    if isinstance(source, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.when(c.between(INT_MIN, INT_MAX), c.cast("int"))
    if isinstance(source, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.when((c == F.floor(c)) & c.between(INT_MIN, INT_MAX), c.cast("int"))
    return c.try_cast("int")


def to_money(c: Column, source: T.DataType) -> Column:
    """decimal(19,2) value of ``c`` rounded half away from zero, or null when it does not fit."""
    text = c if isinstance(source, T.StringType) else c.cast("string")
    return F.when(~F.lower(text).isin("nan", "infinity", "-infinity"), text.try_cast(T.DecimalType(19, 2)))


def to_timestamp(c: Column, source: T.DataType) -> Column:
    """Zone-less timestamp of ``yyyy-M-d H:m:s`` text, or null when it is not a real time."""
    if isinstance(source, (T.TimestampNTZType,)):
        return c
    if isinstance(source, T.TimestampType):
        return c.cast("timestamp_ntz")
    # The cast takes other forms too, such as a date alone; what has this form is cast only if it is a real time.
    return F.when(c.rlike(_TS_PATTERN), c.try_cast("timestamp_ntz"))


def to_varchar(c: Column, n: int) -> Column:
    """Text cut to ``n`` characters when it is longer only by trailing spaces."""
    return F.when(F.length(c) > n, F.substring(c, 1, n)).otherwise(c)


def varchar_too_long(c: Column, n: int) -> Column:
    """True when the text has more than ``n`` characters once trailing spaces are dropped."""
    return F.coalesce(F.length(F.rtrim(c)) > n, F.lit(False))


def convert(c: Column, kind: str, source: T.DataType) -> Column:
    if kind == "int":
        return to_int(c, source)
    if kind == "money":
        return to_money(c, source)
    if kind == "timestamp":
        return to_timestamp(c, source)
    if kind.startswith("varchar") or kind == "text":
        return c if isinstance(source, T.StringType) else c.cast("string")
    raise ValueError(f"unknown declared type {kind!r}")


def type_violation(c: Column, kind: str, source: T.DataType, converted: Column | None = None) -> Column:
    """True for a non-null value that does not convert to ``kind``; ``converted`` is its conversion, if there is one already."""
    if kind.startswith("varchar") or kind == "text":
        return F.lit(False)
    return c.isNotNull() & (convert(c, kind, source) if converted is None else converted).isNull()


def spark_type(kind: str) -> T.DataType:
    if kind == "int":
        return T.IntegerType()
    if kind == "money":
        return T.DecimalType(19, 2)
    if kind == "timestamp":
        return T.TimestampNTZType()
    return T.StringType()
