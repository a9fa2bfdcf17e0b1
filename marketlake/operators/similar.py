"""Similarity join of texts by the character sequences they share.

Two texts are similar if a given share of the different three-character sequences
found in either occurs in both; a shorter text is one sequence.  In any fixed order
of all sequences, two such texts share one among their first few, so only texts
that agree on one of those are compared (prefix filtering).  No similar pair is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 3


def sequences(text: Column) -> Column:
    """The different character sequences of a text."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (SIZE - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(text, at, SIZE)))


def similar_texts(left: DataFrame, right: DataFrame, within: Sequence[str], text: str, percent: int = 50) -> DataFrame:
    """(within..., text, other, share): every text of ``left`` with each similar text of ``right``.

    Only rows that agree in the ``within`` columns are compared.  Both tables are
    reduced to their different texts first; a text is similar to itself.
    """
    def described(df: DataFrame, name: str) -> DataFrame:
        # Ordering by hash puts no frequent ending or beginning first.
        ordered = F.array_sort(F.transform(sequences(F.col(text)), lambda s: F.struct(F.xxhash64(s).alias("h"), s.alias("s"))))["s"]
        return df.select(*within, text).where(F.col(text).isNotNull()).distinct().select(*within, F.col(text).alias(name), ordered.alias(f"{name}_set"))

    def keyed(df: DataFrame, name: str) -> DataFrame:
        n = F.size(f"{name}_set")
        first = n - F.ceil(n * percent / 100).cast("int") + 1
        return df.select("*", F.explode(F.slice(f"{name}_set", 1, F.least(first, n))).alias("shared"))

    pairs = keyed(described(left, "text"), "text").join(keyed(described(right, "other"), "other"), [*within, "shared"]).drop("shared")
    sizes = F.size("text_set"), F.size("other_set")
    both = F.size(F.array_intersect("text_set", "other_set"))
    either = sizes[0] + sizes[1] - both
    # Sets of too different sizes need no look inside.
    close = pairs.where(F.least(*sizes) * 100 >= F.greatest(*sizes) * percent).where(both * 100 >= either * percent)
    return close.select(*within, "text", "other", (both / either).alias("share")).distinct()
