"""Groups of spelling variants among the words of a corpus.

Words one edit apart have almost the same letters.  A matrix of letter counts for
a block of words, multiplied by its own transpose, gives the squared distances of
all its pairs at once: 1 for a letter more or less, 2 for another letter.  Pairs
at most two apart whose lengths are equal or adjacent are then compared letter by
letter.

Words only meet where they can be one edit apart: such words share either their
first or their last half.  Buckets of one half that hold more than BLOCK words are
split, and every two of their parts meet in a block of their own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import column, small_side

#: Latin letters, accented ones and the two signs between them included.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Words of one bucket that are compared in one matrix.
BLOCK = 2048
#: Words of several small buckets that share a matrix.
SHARED = 64
#: Columns of a matrix.  Letters that share a column only let more pairs through to the comparison by letter.
COLUMNS = 128
#: Different words that a task holds before it passes their counts on.
HELD = 200_000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def passed_on() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return batch

    for batch in batches:
        for text in batch.column(0):
            counts.update(LETTERS.findall((text.as_py() or "").encode().lower().decode()))
            if len(counts) > HELD:
                yield passed_on()
    yield passed_on()


def count_words(docs: DataFrame, text_col: str) -> DataFrame:
    """(word, n) for every run of Latin letters in the whole texts, with A-Z lower-cased; null texts have none."""
    words = docs.select(column(docs, text_col).cast("string")).mapInArrow(_count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n"))


def _agreeing(letters: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many letters agree from positions `a` and `b` on in the direction of `step`, up to `most`."""
    agreeing, going = np.zeros(len(a), np.int64), np.arange(len(a))
    k = 0
    while len(going):
        going = going[most[going] > k]
        going = going[letters[a[going] + k * step] == letters[b[going] + k * step]]
        k += 1
        agreeing[going] = k
    return agreeing


def near_pairs(words: list[str], bucket: np.ndarray) -> np.ndarray:
    """Every two words of one bucket that are one edit apart: both positions, the shorter length and the common first letters."""
    lengths = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    cells = np.repeat(np.arange(len(words)) * COLUMNS, lengths) + letters % COLUMNS
    counts = np.bincount(cells, minlength=len(words) * COLUMNS).reshape(-1, COLUMNS).astype(float)
    squares = (counts**2).sum(axis=1)
    distances = squares[:, None] + squares[None, :] - 2 * (counts @ counts.T)
    a, b = np.nonzero(np.triu((distances <= 2) & (bucket[:, None] == bucket[None, :]), 1))
    shorter, longer = np.minimum(lengths[a], lengths[b]), np.maximum(lengths[a], lengths[b])
    ends = np.cumsum(lengths)
    first = _agreeing(letters, ends[a] - lengths[a], ends[b] - lengths[b], shorter, 1)
    last = _agreeing(letters, ends[a] - 1, ends[b] - 1, shorter, -1)
    # All but one letter agree from either end.
    near = (longer - shorter <= 1) & (first + last >= longer - 1) & ((first < shorter) | (shorter < longer))
    return np.stack([a, b, shorter, first])[:, near]


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of each pair, with the other word's count.

    A pair counts in the bucket of its shorter length, in that of the first half
    if both halves agree, and in a part's own block if both are of that part.
    """
    for batch in batches:
        members, offsets = batch.column(0).flatten(), batch.column(0).offsets.to_numpy()
        texts, n, part = members.field("word"), members.field("n"), members.field("part").to_numpy()
        words, offsets = texts.to_pylist(), offsets - offsets[0]
        bucket = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        last, size, crossed = (batch.column(k).to_numpy(zero_copy_only=False) for k in (1, 2, 3))
        found, row = [], 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SHARED, "right")) - 1)
            start = offsets[row]
            a, b, shorter, first = near_pairs(words[start : offsets[end]], bucket[start : offsets[end]])
            a, b = a + start, b + start
            at = bucket[a]
            own = (shorter == size[at]) & ~(last[at] & (first >= shorter // 2)) & ~(crossed[at] & (part[a] == part[b]))
            found += [(a[own], b[own]), (b[own], a[own])]
            row = end
        one, other = (np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2
        yield pa.RecordBatch.from_arrays([texts.take(pa.array(one)), texts.take(pa.array(other)), n.take(pa.array(other))], ["word", "other", "other_n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n) for every two different words of (word, n) that are one edit apart, in both directions."""
    size = F.length("word")
    # `size` is the shorter length of the pairs that a bucket is for.
    halves = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("size")).where("size > 0").select(
        "word", "n", "size", F.explode(F.array(F.lit(False), F.lit(True))).alias("last")
    )
    half = F.floor(F.col("size") / 2).cast("int")
    keyed = halves.withColumn("half", F.when(F.col("last"), F.right("word", half)).otherwise(F.left("word", half)))
    key = ["size", "last", "half"]
    large = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > BLOCK).checkpoint()
    parts = F.ceil(F.coalesce("held", F.lit(1)) * 2 / BLOCK).cast("int")
    blocks = keyed.join(small_side(large), key, "left").withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int"))
    met = lambda other: F.struct(F.least(other, "part").alias("a"), F.greatest(other, "part").alias("b"))
    blocks = blocks.select(*key, "word", "n", "part", F.explode(F.transform(F.sequence(F.lit(0), parts - 1), met)).alias("block"))
    members = blocks.groupBy(*key, "block").agg(F.collect_list(F.struct("word", "n", "part")).alias("words")).where(F.size("words") > 1)
    return members.select("words", "last", "size", F.expr("block.a <> block.b").alias("crossed")).mapInArrow(_near, "word string, other string, other_n long")


def spelling_variants(words: DataFrame, dominance: int = 10) -> DataFrame:
    """Each word of (word, n) with the spelling that it is a variant of.

    `form` is the most frequent word one edit away (of equals, the first by code
    points), if that is at least `dominance` times as frequent, else null;
    `form_n` is its count and `n_near` the number of words one edit away.  `root`
    follows the forms to the last, which is the word itself if it has none.
    Words are different and not null.
    """
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best")
    )
    of = F.col("best.less") <= -dominance * F.col("n")
    known = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(of, F.col("best.form")).alias("form"), F.when(of, -F.col("best.less")).alias("form_n")
    ).checkpoint()
    # Each round doubles the forms that a root is ahead; counts grow with every form, so a chain is short.
    roots = known.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        step = small_side(roots).select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = roots.join(step, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = ahead.select("word", "root")
        if ahead.where("moved").isEmpty():
            break
    return known.join(small_side(roots), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
