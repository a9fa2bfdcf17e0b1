"""Purchase-time parsing and day arithmetic.

Order timestamps arrive as zone-less text ``yyyy-MM-dd HH:mm:ss``.  The day of an
order is the calendar date of that wall-clock time; the time of day never matters.
All parsing stays in JVM expressions so it runs inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text layout of every source timestamp: four-digit year, two-digit fields.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_strict_timestamp(c: Column | str) -> Column:
    """True when non-null text is a real ``yyyy-MM-dd HH:mm:ss`` time (two-digit fields)."""
    c = _col(c)
    return F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)).isNotNull()


def strict_timestamp_or_null(c: Column | str) -> Column:
    """Zone-less timestamp of strictly formatted text; null for null or malformed text.

    The validity test runs first so that ``to_timestamp_ntz`` only ever sees text
    it accepts, whatever the session's ANSI setting.  The wall-clock value is kept
    as is: no session time zone is involved.
    """
    c = _col(c)
    return F.when(is_strict_timestamp(c), F.to_timestamp_ntz(c, F.lit(TIMESTAMP_FORMAT)))


def strict_timestamp_or_fail(c: Column | str, what: str = "purchase timestamp") -> Column:
    """As :func:`strict_timestamp_or_null`, but malformed non-null text fails the job.

    The failure is raised inside the executors by ``raise_error``, so no extra pass
    over the data is needed to enforce it.
    """
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(is_strict_timestamp(c), F.to_timestamp_ntz(c, F.lit(TIMESTAMP_FORMAT)))
        .otherwise(F.raise_error(F.concat(F.lit(f"unparsable {what}: '"), c, F.lit("'"))).cast("timestamp_ntz"))
    )


def purchase_date(c: Column | str, on_bad: str = "fail") -> Column:
    """Calendar day of a purchase-time text column.

    ``on_bad='fail'`` raises on malformed text; ``on_bad='null'`` yields null for it.
    """
    ts = strict_timestamp_or_fail(c) if on_bad == "fail" else strict_timestamp_or_null(c)
    return ts.cast("date")


def day_prefix_filter(c: Column | str, day: _dt.date) -> Column:
    """A pushable pre-filter for rows purchased on ``day``.

    Any strictly formatted timestamp of that day starts with ``'yyyy-MM-dd '``, so
    this ``startsWith`` predicate reaches the Parquet reader as a pushed filter and
    lets it skip row groups.  It is a superset test: callers still compare the
    parsed day.
    """
    return _col(c).startswith(day.isoformat() + " ")


def padded_date_parts(day: Column | str) -> tuple[Column, Column, Column]:
    """Year, month and day of a date column as text padded to 4, 2 and 2 characters."""
    day = _col(day)
    return (
        F.lpad(F.year(day).cast("string"), 4, "0"),
        F.lpad(F.month(day).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(day).cast("string"), 2, "0"),
    )


def as_date(value: _dt.date | str) -> _dt.date:
    """Accept a ``date`` or ISO ``yyyy-MM-dd`` text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))
