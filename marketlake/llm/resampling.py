"""Importance resampling towards a target distribution.

1. Features are runs of one to three words, hashed into buckets.  Their counts in
   the corpus and in the target texts give each bucket a gain, the logarithm of
   how much more often the target has it.  Gains are an array, so a document's
   weight is a sum over array positions.
2. A document's score is its weight plus Gumbel noise from a hash of its id.
   The highest scores are then a draw without replacement in proportion to the
   exponentials of the weights.
3. The cut-off is located without sorting the corpus: a quantile sketch gives two
   scores that should enclose it, exact counts outside them prove it or widen
   them, and only the rows between are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import column
from .pieces import folding, word_pieces
from .words import NOT_ALPHANUMERIC

BUCKETS = 10_000
#: Consecutive words of the longest feature.
RUN = 3
#: Gains and scores count in thousandths.
SCALE = 1000
#: Size of the quantile sketch, and the share of rows first taken on each side of the estimated cut-off.
SKETCH, MARGIN = 4000, 0.002

_FOLD = folding(NOT_ALPHANUMERIC)


def feature_buckets(text: str | None, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of a text: how many words each adds, and the buckets of the features that end in it."""
    before: list[list[int]] = [[] for _ in range(RUN - 1)]
    for words in word_pieces(text, _FOLD):
        if not words:
            continue
        found = [list(map(crc32, words))]
        following = [b" " + w for w in words]
        # A checksum goes on from that of the run without its last word.
        for k in range(1, RUN):
            shorter = before[k - 1] + found[k - 1]
            before[k - 1] = shorter[-1:]
            found.append(list(map(crc32, following[len(words) + 1 - len(shorter) :], shorter)))
        yield len(words), np.array(sum(found, []), np.int64) % buckets


def _counts(buckets: int):
    """Features in each bucket, over the rows of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in feature_buckets(text.as_py(), buckets):
                    counts += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, text_col: str, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket: `buckets` numbers, whatever the number of texts."""
    found = texts.select(column(texts, text_col).cast("string")).mapInArrow(_counts(buckets), "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket: the logarithm of its smoothed share in the target over that in the source, in thousandths."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array(
        [math.floor(SCALE * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target))) for s, t in zip(source.tolist(), target.tolist(), strict=True)],
        np.int64,
    )


def _weights(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, 3), np.int64)
            for row, text in zip(rows, batch.column(1), strict=True):
                for words, found in feature_buckets(text.as_py(), len(gains)):
                    row += words, len(found), gains[found].sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], ["id", "n_words", "n_features", "weight"])

    return run


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """Number rows from 1 on by falling score, then id, then `row`; no task sorts more than its range."""
    order = [F.col("score").desc(), F.col("id").asc_nulls_last(), F.col("row")]
    spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.monotonically_increasing_id()
    placed = rows.repartitionByRange(spread, *order).sortWithinPartitions(*order).select(
        "*", F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("place")
    ).checkpoint()
    # One row per partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return placed.join(F.broadcast(offsets), "part").withColumn(name, F.col("offset") + F.col("place") + 1).select(*rows.columns, name)


def bracket(scores: DataFrame, n: int, total: int, margin: float = MARGIN) -> tuple[int, int, int]:
    """Two scores, the `n`-th highest of all `total` between them or equal to one, and how many rows are above both."""
    sketch = scores.agg(F.kll_sketch_agg_bigint("score", SKETCH).alias("sketch")).checkpoint()
    while True:
        low, high = (min(1.0, max(0.0, 1 - n / total + side)) for side in (-margin, margin))
        low, high = sketch.select(*[F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)) for share in (low, high)]).first()
        above, reached = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < n <= reached:
            return low, high, above
        margin = 4 * margin + 1 / total


def highest(scored: DataFrame, n: int) -> DataFrame:
    """The `n` rows with the highest `score`, ties to smaller `id`, then smaller `row`; the input is read several times."""
    total = scored.count()
    if n >= total or n < 1:
        return scored if n >= total else scored.limit(0)
    low, high, above = bracket(scored, n, total)
    between = _numbered(scored.where(F.col("score").between(low, high)), "at")
    return scored.where(F.col("score") > high).unionByName(between.where(F.col("at") <= n - above).drop("at"))


def resample(
    docs: DataFrame, target: DataFrame, id_col: str, text_col: str, target_text_col: str, percent: int = 5, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Every document with its n_features, weight and score, and its rank among the drawn ones, else null.

    Of the documents with at least `min_words` words, `percent` in 100 are drawn,
    so that they resemble the target texts.  Words are runs of letters and digits
    with A-Z lower-cased; every character outside ASCII counts as a letter.  Null
    and empty texts have no features and a weight of 0.  Rows that repeat an id
    share their noise but are drawn one by one; a missing id counts as an empty one.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))
    texts = docs.select(column(docs, id_col).alias("id"), column(docs, text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    weighed = texts.mapInArrow(_weights(gains), f"id {id_type}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-SCALE * F.log(-F.log(chance)))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    able = scored.where(F.col("n_words") >= min_words)
    drawn = _numbered(highest(able, able.count() * percent // 100), "rank")
    ranks = drawn.select("row", "rank")
    ranked = scored.join(ranks, "row", "left")
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
