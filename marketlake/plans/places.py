"""Repairs of places: one spelling per location, and locations for parties that lack one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.similar import similar_texts
from . import relational as REL


def _tidy(column: str) -> Column:
    return F.trim(F.lower(column))


def location_spellings(points: DataFrame) -> DataFrame:
    """(location_id, city, state, spellings): the spelling that wins each location's vote.

    Different rows vote for their city and state, in lower case and without outer
    spaces.  A spelling also has the votes of the location's similar ones; of
    equals, the one with more votes of its own wins, then the first in order.
    ``spellings`` counts the exact texts.
    """
    votes = points.distinct().groupBy("location_id", _tidy("city").alias("city"), _tidy("state").alias("state")).agg(F.count(F.lit(1)).alias("own")).checkpoint()
    place = ["location_id", "state"]
    alike = similar_texts(votes, votes, place, "city").select(*place, F.col("text").alias("city"), F.col("other"))
    others = votes.select(*place, F.col("city").alias("other"), F.col("own").alias("votes"))
    support = alike.join(others, [*place, "other"]).groupBy(*place, "city").agg(F.sum("votes").alias("support"))
    ranked = votes.join(support, [*place, "city"]).select("location_id", F.struct((-F.col("support")).alias("s"), (-F.col("own")).alias("o"), "city", "state").alias("best"))
    winner = ranked.groupBy("location_id").agg(F.min("best").alias("best")).select("location_id", "best.city", "best.state")
    exact = points.select("location_id", "city", "state").distinct().groupBy("location_id").agg(F.count(F.lit(1)).alias("spellings"))
    return winner.join(exact, "location_id")


def respelled(points: DataFrame, winners: DataFrame) -> DataFrame:
    """The geolocation rows with their location's winning city and state."""
    new = winners.select("location_id", F.col("city").alias("_city"), F.col("state").alias("_state"))
    joined = points.join(new, "location_id", "left")
    changed = {"city": F.coalesce("_city", "city").alias("city"), "state": F.coalesce("_state", "state").alias("state")}
    return joined.select(*[changed.get(c, F.col(f"`{c}`")) for c in points.columns])


def valid_locations(points: DataFrame) -> DataFrame:
    """(location_id,) of the locations that load into the relational model from these rows."""
    checked = REL.validate({"geo_points": points}, ["location"])["location"]
    return REL.valid_rows(checked, REL.CONTRACTS["location"]).select(F.col("location_id").cast("long")).distinct()


#: The exports of parties with a location, and their id columns.
PARTIES = {"customer": ("buyers", "customer_id"), "seller": ("merchants", "seller_id")}


def unknown_locations(tables: Mapping[str, DataFrame], points: DataFrame) -> DataFrame:
    """(party, party_id, zip_code_prefix, city, state) of the parties without a known location, each once."""
    known = points.select("location_id").distinct()
    parts = [
        tables[table].join(known, "location_id", "left_anti").select(F.lit(party).alias("party"), F.col(key).alias("party_id"), "zip_code_prefix", "city", "state")
        for party, (table, key) in PARTIES.items()
    ]
    return parts[0].unionByName(parts[1]).distinct()


#: Cities are looked for at these shares in turn, in percent; what is found at one is not looked for at the next.
SHARES = (100, 80, 65, 50)


def match_locations(wanted: DataFrame, points: DataFrame) -> DataFrame:
    """``wanted`` with ``found_location_id``, the best location in the same state with a similar city.

    The same zip prefix counts most, then the similarity, then the smaller id; null
    if no city is similar.  So cities are first compared within their zip prefix.
    Only those without a match there are compared with the whole state, and the most
    similar ones are looked for first: few cities are left for the wide search, which
    compares many.  Locations are reduced to the smallest id per city, and per city
    and zip prefix, before they are joined.
    """
    wanted = wanted.withColumns({"text": _tidy("city"), "_state": _tidy("state"), "_zip": F.col("zip_code_prefix")})
    places = points.select(_tidy("state").alias("_state"), _tidy("city").alias("text"), F.col("zip_code_prefix").alias("_zip"), "location_id")

    def best(left: DataFrame, place: list[str], percent: int, name: str) -> DataFrame:
        ids = places.groupBy(*place, F.col("text").alias("other")).agg(F.min("location_id").alias("id"))
        first = F.min(F.struct((-F.col("share")).alias("less"), "id"))["id"]
        return similar_texts(left, places, place, "text", percent).join(ids, [*place, "other"]).groupBy(*place, "text").agg(first.alias(name)).checkpoint()

    nearby = best(wanted, ["_state", "_zip"], SHARES[-1], "nearby")
    left = wanted.join(nearby, ["_state", "_zip", "text"], "left_anti").select("_state", "text").distinct().checkpoint()
    anywhere = left.select("_state", "text", F.lit(None).cast(points.schema["location_id"].dataType).alias("anywhere")).limit(0)
    for percent in SHARES:
        if left.isEmpty():
            break
        found = best(left, ["_state"], percent, "anywhere")
        anywhere = anywhere.unionByName(found)
        left = left.join(found, ["_state", "text"], "left_anti").checkpoint()
    found = wanted.join(nearby, ["_state", "text", "_zip"], "left").join(anywhere, ["_state", "text"], "left")
    return found.select("party", "party_id", "zip_code_prefix", "city", "state", F.coalesce("nearby", "anywhere").alias("found_location_id"))


def with_found_locations(tables: Mapping[str, DataFrame], points: DataFrame, found: DataFrame) -> dict[str, DataFrame]:
    """The exports of the parties, with the found location in the rows whose own was missing or unknown."""
    known = points.select(F.col("location_id").alias("_known")).distinct()
    place = ["zip_code_prefix", "city", "state"]
    filled = {}
    for party, (table, key) in PARTIES.items():
        rows = tables[table]
        new = found.where(F.col("party") == party).select(F.col("party_id").alias("_id"), *[F.col(c).alias(f"_{c}") for c in place], "found_location_id")
        same = F.col(key).eqNullSafe(F.col("_id"))
        for c in place:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        joined = rows.join(known, F.col("location_id") == F.col("_known"), "left").join(new, same, "left")
        location = F.coalesce("_known", "found_location_id", "location_id").alias("location_id")
        filled[table] = joined.select(*[location if c == "location_id" else rows[f"`{c}`"] for c in rows.columns])
    return filled
