"""Repairs of places against plain versions over all rows."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from marketlake import jobs
from marketlake.operators.similar import similar_texts
from marketlake.plans import places
from marketlake.plans.places import location_spellings, match_locations, unknown_locations

from .conftest import data_dir


def sequences(text):
    return {text[k : k + 3] for k in range(len(text) - 2)} or {text}


def share(a, b):
    a, b = sequences(a), sequences(b)
    return len(a & b) / len(a | b)


def tidy(text):
    return text.lower().strip(" ")


def rows_of(scale, table):
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def test_similar_texts_match_all_pairs(spark):
    cities = ["", "a", "ab", "abc", "abcd", "bcde", "são paulo", "sao paulo", "são  paulo", "santos", "santo", "aaaa", "aaa", "paulo são"]
    table = spark.createDataFrame([(k % 2, c) for k, c in enumerate(cities * 3)] + [(1, None), (None, "ab")], "part int, city string")
    got = {tuple(r) for r in similar_texts(table, table, ["part"], "city").collect()}
    parts = {(k % 2, c) for k, c in enumerate(cities * 3)}
    assert got == {(p, a, b, share(a, b)) for p, a in parts for q, b in parts if p == q and share(a, b) >= 0.5}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spellings_match_a_plain_vote(spark, scale):
    points = rows_of(scale, "geo_points")
    votes, exact = defaultdict(lambda: defaultdict(int)), defaultdict(set)
    for row in {tuple(r.items()) for r in points}:
        r = dict(row)
        votes[r["location_id"]][tidy(r["city"]), tidy(r["state"])] += 1
        exact[r["location_id"]].add((r["city"], r["state"]))
    want = {}
    for location, own in votes.items():
        support = {a: sum(n for b, n in own.items() if a[1] == b[1] and share(a[0], b[0]) >= 0.5) for a in own}
        want[location] = (*min(own, key=lambda s: (-support[s], -own[s], s)), len(exact[location]))
    got = jobs.merge_city_spellings(spark, data_dir(scale)).collect()
    assert {r[0]: tuple(r)[1:4] for r in got} == want and len(got) == len(want)
    valid = {r[0] for r in jobs.contract_location(spark, data_dir(scale)).collect()}
    assert {r["location_id"] for r in got if r["valid_before"]} == valid
    assert sum(r["valid_after"] for r in got) > len(valid)
    # Merging merged rows changes nothing.
    merged = spark.read.parquet(spark.conf.get("marketlake.lake.root") + "/respelled/geo_points.parquet")
    assert {r[0]: tuple(r)[1:3] for r in location_spellings(merged).collect()} == {k: v[:2] for k, v in want.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_locations_match_a_search_of_all_points(spark, scale):
    points = [(tidy(p["state"]), tidy(p["city"]), p["zip_code_prefix"], p["location_id"]) for p in rows_of(scale, "geo_points")]
    known, want = {p[3] for p in points}, {}
    for party, table, key in (("customer", "buyers", "customer_id"), ("seller", "merchants", "seller_id")):
        for r in rows_of(scale, table):
            if r["location_id"] not in known:
                near = [(z != r["zip_code_prefix"], -share(tidy(r["city"]), c), i) for s, c, z, i in points if s == tidy(r["state"]) and share(tidy(r["city"]), c) >= 0.5]
                want[party, r[key], r["zip_code_prefix"], r["city"], r["state"]] = min(near)[2] if near else None
    got = jobs.match_unknown_locations(spark, data_dir(scale)).collect()
    assert {tuple(r)[:5]: r[5] for r in got} == want and len(got) == len(want)
    # The written exports keep all rows, and only unknown locations have changed.
    located = spark.read.parquet(spark.conf.get("marketlake.lake.root") + "/located/buyers.parquet").collect()
    before = rows_of(scale, "buyers")
    assert len(located) == len(before)
    kept = lambda rows: sorted(tuple(r.values()) for r in rows if r["location_id"] in known)
    assert set(kept(before)) <= set(kept(r.asDict() for r in located))
    missing = {k[1:]: v for k, v in want.items() if k[0] == "customer"}
    assert sum(r["location_id"] in known for r in located) == sum(
        r["location_id"] in known or missing[tuple(r[c] for c in ("customer_id", "zip_code_prefix", "city", "state"))] is not None for r in before)


def test_parties_without_any_similar_city(spark):
    points = spark.createDataFrame([(1, "01000", "santos", "sp")], "location_id long, zip_code_prefix string, city string, state string")
    party = "{} long, location_id long, zip_code_prefix string, city string, state string"
    tables = {
        "buyers": spark.createDataFrame([(1, None, "01000", "Santos ", "SP"), (2, 9, "02000", "recife", "sp"), (3, 1, "0", "x", "y")], party.format("customer_id")),
        "merchants": spark.createDataFrame([(1, None, None, None, None)], party.format("seller_id")),
    }
    found = match_locations(unknown_locations(tables, points), points).collect()
    assert {(r["party"], r["party_id"], r["found_location_id"]) for r in found} == {("customer", 1, 1), ("customer", 2, None), ("seller", 1, None)}


def test_only_cities_without_a_match_in_their_zip_are_compared_with_the_state(spark, monkeypatch):
    points = spark.createDataFrame([(1, "01000", "santos", "sp"), (2, "02000", "santo", "sp"), (3, "02000", "olinda", "sp")], "location_id long, zip_code_prefix string, city string, state string")
    wanted = [("customer", 1, "02000", "santos", "sp"), ("customer", 2, "01000", "santos", "sp"), ("customer", 3, "09000", "olindas", "sp")]
    searched = []

    def recorded(left, right, within, text, percent):
        searched.append((tuple(within), sorted(r[text] for r in left.select(text).distinct().collect())))
        return similar_texts(left, right, within, text, percent)

    monkeypatch.setattr(places, "similar_texts", recorded)
    find = lambda rows: {r["party_id"]: r["found_location_id"] for r in match_locations(spark.createDataFrame(rows, "party string, party_id long, zip_code_prefix string, city string, state string"), points).collect()}
    assert find(wanted) == {1: 2, 2: 1, 3: 3}
    assert {s for within, texts in searched if within == ("_state",) for s in texts} == {"olindas"}
