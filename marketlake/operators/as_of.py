"""As-of join: for each row, the latest event of its key up to the row's own time.

Putting the rows and events of a key into one window would gather a heavy key in
one task.  Here the events are first reduced to the latest of each day, so that a
key brings at most one entry per calendar day to the join, and the events within
a day, at most one per distinct time and label, are only needed by rows of that
very day.  Both joins are plain equi-joins, whose heavy keys adaptive execution
splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, key: str, at: Column, events: DataFrame, event_at: str, rank: str) -> DataFrame:
    """Every row with ``event``, a struct of its key's latest event at or before ``at``.

    ``events`` has the column ``key``, the time ``event_at`` and ``rank``, which
    decides between events of the same time; the struct holds both and all further
    columns.  ``event`` is null if the time is null or there is no such event.
    Repeated events change nothing, and repeated rows stay repeated.
    """
    others = [c for c in events.columns if c not in (key, event_at, rank)]
    event = F.struct(event_at, rank, *others)
    day = lambda c: F.to_date(c)
    known = events.where(F.col(event_at).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("_key"), event.alias("_event")).distinct()
    known = known.withColumn("_day", day(F.col("_event")[event_at]))
    by_day = known.groupBy("_key", "_day").agg(F.max("_event").alias("_last"), F.collect_list("_event").alias("_events"))
    earlier = by_day.groupBy("_key").agg(F.collect_list(F.struct("_day", "_last")).alias("_days"))
    dated = rows.withColumn("_at", at).withColumn("_on", day("_at"))
    same_day = by_day.select(F.col("_key").alias("_same_key"), "_day", "_events")
    joined = dated.join(earlier, dated[key] == earlier["_key"], "left").join(
        same_day, (F.col(key) == F.col("_same_key")) & (F.col("_on") == F.col("_day")), "left"
    )
    within = F.array_max(F.filter("_events", lambda e: e[event_at] <= F.col("_at")))
    before = F.array_max(F.filter("_days", lambda d: d["_day"] < F.col("_on")))["_last"]
    return joined.select(*[dated[f"`{c}`"] for c in rows.columns], F.coalesce(within, before).alias("event"))
