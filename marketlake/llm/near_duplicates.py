"""Near-duplicate documents: SuperMinHash signatures, banding, verification, components.

1. Every text becomes the set of its word shingles; documents with equal sets
   are one node from here on.
2. Signatures are cut into bands; sets that agree on a band meet in a bucket.
   Each bucket links its members to its smallest document only, so a bucket of n
   gives n - 1 candidate links, not all pairs.
3. Candidate links are confirmed on the full sets.
4. A bucket whose members are still in different components may hide a link that
   avoids its smallest document.  Members outside the largest component are
   compared with the others in blocks of bounded size, which only report links.
5. Components over all confirmed links give each document its group.

With 24 bands of 4 registers, a pair at the threshold of 0.8 shares no bucket
once in 300,000 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .frames import column, lists, small_side
from .superminhash import bands, signatures
from .words import WordHasher, distinct, shingles

REGISTERS = 96
BAND_ROWS = 4
#: Documents on each side of a compared block.
BLOCK = 256


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def _describe(words: int):
    """Per document: size and identity of its shingle set, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            ids = batch.column(0)
            for row, hashes, offsets in hasher.chunks(batch.column(1)):
                sets, rows = distinct(*shingles(hashes, offsets, words))
                sizes = np.diff(rows)
                sums = np.concatenate([[0], np.cumsum(sets, dtype=np.uint64)]).astype(np.uint64)
                squares = np.concatenate([[0], np.cumsum(sets * (sets | np.uint64(1)), dtype=np.uint64)]).astype(np.uint64)
                keys = bands(signatures(sets, rows, REGISTERS), BAND_ROWS)
                keys = keys[sizes > 0]
                per_row = np.where(sizes > 0, REGISTERS // BAND_ROWS, 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(row, len(sizes)),
                        pa.array(sizes),
                        pa.array(_signed(sums[rows[1:]] - sums[rows[:-1]])),
                        pa.array(_signed(squares[rows[1:]] - squares[rows[:-1]])),
                        lists(_signed(keys.ravel()), np.concatenate([[0], np.cumsum(per_row)])),
                    ],
                    ["id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return run


def _sets(words: int):
    """Per document: its full shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for row, hashes, offsets in hasher.chunks(batch.column(1)):
                sets, rows = distinct(*shingles(hashes, offsets, words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(rows) - 1), lists(_signed(sets), rows)], ["id", "shingles"]
                )

    return run


def _links_of_block(percent: int):
    """Confirmed links between a block's queries and its members of other components."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        asked, given = block[block.asks], block[~block.asks]
        found = []
        if len(asked) and len(given):
            elements = np.concatenate(given.shingles.to_list())
            owner = np.repeat(np.arange(len(given)), given.shingles.map(len))
            order = np.argsort(elements, kind="stable")
            elements, owner = elements[order], owner[order]
            sizes, groups, ids = given.shingles.map(len).to_numpy(), given.component.to_numpy(), given.id.to_numpy()
            for row in asked.itertuples():
                low, high = np.searchsorted(elements, row.shingles, "left"), np.searchsorted(elements, row.shingles, "right")
                spans = high - low
                at = np.repeat(low - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans) + np.arange(spans.sum())
                shared = np.bincount(owner[at], minlength=len(given))
                linked = (100 * shared >= percent * (sizes + len(row.shingles) - shared)) & (groups != row.component)
                found += [(row.id, other) for other in ids[linked]]
        return pd.DataFrame(found, columns=["u", "v"]).astype({"u": block.id.dtype, "v": block.id.dtype})

    return run


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, n_shingles, component_id and kept.

    Words are runs of non-white-space characters with A-Z lower-cased.  Two
    documents are linked when their sets of `words`-word shingles have a Jaccard
    similarity of at least `percent` / 100.  A text with fewer words is one
    shingle; null, empty and blank texts have none and link with nothing.
    `component_id` is the smallest id reachable over links and `kept` marks that
    document.  Rows that repeat an id are one document, kept or dropped together;
    rows without an id stay alone, with a null component, and are kept.
    """
    texts = docs.select(column(docs, id_col).cast("long").alias("id"), column(docs, text_col).cast("string").alias("text"))
    described = texts.mapInArrow(
        _describe(words), "id long, n_shingles long, set_a long, set_b long, bands array<long>"
    ).checkpoint()
    filled = described.where("id is not null and n_shingles > 0")
    same_set = ["n_shingles", "set_a", "set_b"]
    first = filled.groupBy(*same_set).agg(F.min("id").alias("first_id"))
    copies = filled.join(first, same_set).select("id", "first_id")

    buckets = (
        filled.join(first.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi")
        .select("id", F.posexplode("bands").alias("band", "key"))
    )
    heads = buckets.groupBy("band", "key").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    stars = (
        buckets.join(heads.drop("last"), ["band", "key"]).where("id <> head").select("id", "head").distinct().checkpoint()
    )

    candidates = stars.select("id").union(stars.select("head")).distinct().checkpoint()
    sets = (
        texts.join(small_side(candidates), "id", "left_semi")
        .mapInArrow(_sets(words), "id long, shingles array<long>")
        .checkpoint()
    )
    shared = F.size(F.array_intersect("mine", "theirs"))
    links = (
        stars.join(sets.withColumnRenamed("shingles", "mine"), "id")
        .join(sets.select(F.col("id").alias("head"), F.col("shingles").alias("theirs")), "head")
        .where(shared * 100 >= (F.size("mine") + F.size("theirs") - shared) * percent)
        .select(F.col("id").alias("u"), F.col("head").alias("v"))
        .checkpoint()
    )
    more = _links_beside_heads(stars, sets, connected_components(links), percent)
    groups = connected_components(links.union(more).union(copies)).select(F.col("node").alias("id"), "component")

    return described.select("id", "n_shingles").join(groups, "id", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
    )


def _links_beside_heads(stars: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between documents that share a bucket but are both unlike its smallest document."""
    members = stars.union(stars.select("head", "head").distinct())
    members = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "head", "id", F.coalesce("component", "id").alias("component")
    )
    sizes = members.groupBy("head", "component").agg(F.count(F.lit(1)).alias("n"))
    split = (
        sizes.groupBy("head")
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("parts"), F.max_by("component", F.struct("n", "component")).alias("largest"))
        .where("parts > 1 and n > 2")
    )
    members = members.join(split, "head").withColumn("asks", F.col("component") != F.col("largest"))
    askers = members.where("asks").groupBy("head").agg(F.count(F.lit(1)).alias("n_asks"))
    members = members.join(askers, "head")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    own = lambda n: F.pmod(F.xxhash64("id"), blocks(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), blocks(n) - 1)
    # Each block of asking documents meets each block of all members once.
    asking = members.where("asks").select(
        "head", "id", "component", "asks", own("n_asks").alias("row"), F.explode(every("n")).alias("col")
    )
    given = members.select(
        "head", "id", "component", F.lit(False).alias("asks"), F.explode(every("n_asks")).alias("row"), own("n").alias("col")
    )
    return (
        asking.union(given)
        .join(sets, "id")
        .groupBy("head", "row", "col")
        .applyInPandas(_links_of_block(percent), "u long, v long")
        .distinct()
    )
