"""Connected components of a link table, by alternating star contractions.

Every round replaces links by links to the smallest neighbour, so a component
collapses to a star around its smallest node in a logarithmic number of rounds.
Links stay distributed; each round is checkpointed to the shared folder, which
cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    moved = links.join(least, "u").where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node named in the two columns of `links`.

    The component is its smallest node.  Links with a null end and links of a
    node to itself are ignored; repeated links count once.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), a.isNotNull() & b.isNotNull() & (a != b))
    links = links.where(F.col(links.columns[2])).select("u", "v").distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = _small_star(_large_star(links)).checkpoint()
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
