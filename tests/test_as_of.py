"""The as-of join against a search through all events."""

import datetime as dt
import random

from pyspark.sql import functions as F

from marketlake.operators.as_of import as_of_join


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(6)
    time = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 6), minutes=rng.choice([0, 0, 30]))
    key = lambda: rng.choice(["heavy"] * 6 + ["a", "b", "c", None])
    events = [(key(), rng.choice([time(), None]), k % 3, f"e{k % 3}") for k in range(150)]
    events += events[:20]
    rows = [(key(), rng.choice([time(), time(), None]), 1.5) for _ in range(300)] + [("unknown", time(), 0.0)] * 2
    latest = lambda k, at: max((e[1:] for e in events if e[0] == k is not None and at and e[1] and e[1] <= at), default=None)
    want = sorted(repr((*r, latest(*r[:2]))) for r in rows)
    left = spark.createDataFrame(rows, "id string, seen timestamp_ntz, value double")
    right = spark.createDataFrame(events, "id string, at timestamp_ntz, place int, name string")
    got = as_of_join(left, "id", F.col("seen"), right, "at", "place").collect()
    assert sorted(repr((*r[:3], r[3] and tuple(r[3]))) for r in got) == want
    assert as_of_join(left, "id", F.col("seen"), right.limit(0), "at", "place").where("id is not null").count() == sum(r[0] is not None for r in rows)
