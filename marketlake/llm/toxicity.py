"""Toxic passages: maximum-scoring segments of token log-odds.

A lexicon holds the tokens found in significantly more labelled toxic documents
than clean ones, each with its log-odds under a Dirichlet prior.  Words too rare
to judge are read by their stem, so a family of rare forms is learnt as one.
Every other token costs a little, so a text has separate passages of positive
sum; one linear scan finds all maximal ones.  Extreme-value theory turns a
passage's score and the text's length into the number of such passages expected
in a clean text of that length, and a document is judged by its significant ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import column
from .labelled import labelled_sample
from .words import NOT_ALPHANUMERIC, WordHasher, mix, shingles

#: First characters that the rare forms of one word share.
STEM_CHARACTERS = 4
#: Labelled documents the lexicon is learnt from, at most about so many.
SAMPLE_ROWS = 40_000
#: Texts from which a word is judged by itself and not by its stem.
FREQUENT = 8
#: Likelihood-ratio statistic (G) from which a token's use differs between toxic and clean texts.
SIGNIFICANCE = 24.0
#: Log-odds from which a token counts as toxic.
LEAST_SCORE = 1.5
#: Texts of prior evidence, spread over the tokens as in the whole sample.
PRIOR = 10.0
#: Passages as good that a clean text may hold by chance for one to count.
EXPECTED_BY_CHANCE = 0.003


@dataclass(frozen=True)
class Lexicon:
    """Scores by word and by stem (sorted hashes), the cost of any other token, and the calibration."""

    words: np.ndarray
    word_scores: np.ndarray
    stems: np.ndarray
    stem_scores: np.ndarray
    cost: float
    chance: float
    prevalence: float


def _hashers() -> tuple[WordHasher, WordHasher]:
    return WordHasher(NOT_ALPHANUMERIC), WordHasher(NOT_ALPHANUMERIC, stem=STEM_CHARACTERS)


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Three minimum shingle hashes per document; copies agree on at least one."""
    hasher = WordHasher(NOT_ALPHANUMERIC)
    for batch in batches:
        for row, words, offsets in hasher.chunks(batch.column(1)):
            grams, rows = shingles(words, offsets, 2)
            n = len(rows) - 1
            filled = np.diff(rows) > 0
            keys = []
            for salt in range(3):
                least = np.zeros(n, np.uint64)
                if len(grams):
                    least[filled] = np.minimum.reduceat(mix(grams + np.uint64(salt)), rows[:-1][filled])
                keys.append(pa.array(least.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), batch.column(2).slice(row, n), *keys], ["id", "label", "a", "b", "c"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every distinct word of a text with its stem, as a count of toxic or clean texts, summed per batch."""
    whole, stem = _hashers()
    for batch in batches:
        labels = batch.column(2).to_numpy(zero_copy_only=False)
        for (row, words, rows), (_, stems, _) in zip(whole.chunks(batch.column(1)), stem.chunks(batch.column(1)), strict=True):
            # Stems are counted once per text as well, at the first word that has them.
            for kind, tokens in ((0, words), (1, stems)):
                once = [np.unique(tokens[a:b], return_index=True)[1] + a for a, b in zip(rows[:-1], rows[1:], strict=True)]
                toxic = np.repeat(labels[row : row + len(once)], [len(x) for x in once]) == 1
                at = np.concatenate(once).astype(np.int64)
                kinds, first, inverse = np.unique(tokens[at], return_index=True, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(kinds), kind, np.int32)),
                        pa.array(kinds.view(np.int64)),
                        pa.array(stems[at[first]].view(np.int64)),
                        pa.array(np.bincount(inverse, toxic, len(kinds)).astype(np.int64)),
                        pa.array(np.bincount(inverse, ~toxic, len(kinds)).astype(np.int64)),
                    ],
                    ["kind", "token", "stem", "toxic", "clean"],
                )


def _judged(counts: DataFrame, n1: float, n0: float) -> pd.DataFrame:
    """Tokens that significantly more toxic texts hold, with their log-odds score."""
    y1, y0 = F.col("toxic").cast("double"), F.col("clean").cast("double")
    share = (y1 + y0) / (n1 + n0)
    score = F.log((y1 + share * PRIOR) / (n1 + PRIOR)) - F.log((y0 + share * PRIOR) / (n0 + PRIOR))
    part = lambda y, n: F.when(y > 0, y * F.log(y / (share * n))).otherwise(0.0)
    return (
        counts.withColumn("score", score)
        .where((F.col("score") > LEAST_SCORE) & (2 * (part(y1, n1) + part(y0, n0)) > SIGNIFICANCE))
        .select("token", "score")
        .toPandas()
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn the lexicon from about `rows` labelled documents at most.

    Copies of one document count once.  Without toxic labels the lexicon is
    empty and every document scores the same.
    """
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, rows).checkpoint()
    # The sample is bounded, and so is this table of five numbers per sampled document.
    known = sample.mapInArrow(_families, "id long, label int, a long, b long, c long").toPandas().sort_values("id")
    prevalence = (known.label.sum() + 0.5) / (len(known) + 1)
    for key in "abc":
        known = known.drop_duplicates(["label", key])
    kept = docs.sparkSession.createDataFrame(known[["id"]].astype({"id": "int64"}), "id long")
    sample = sample.join(F.broadcast(kept), "id", "left_semi").select("id", "text", "label")
    counts = (
        sample.mapInArrow(_count, "kind int, token long, stem long, toxic long, clean long")
        .groupBy("kind", "token", "stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .checkpoint()
    )
    n1, n0 = float(known.label.sum()), float((known.label == 0).sum())
    empty = np.zeros(0, np.uint64), np.zeros(0)
    if not n1 or not n0:
        return Lexicon(*empty, *empty, 0.0, 1.0, prevalence)
    frequent = counts.where((F.col("kind") == 0) & (F.col("toxic") + F.col("clean") >= FREQUENT))
    stems, words = _judged(counts.where("kind = 1"), n1, n0), _judged(frequent, n1, n0)
    # Frequent words of a toxic stem that are themselves unremarkable keep a score of zero.
    suspects = docs.sparkSession.createDataFrame(stems[["token"]].astype("int64"), "stem long")
    plain = frequent.join(F.broadcast(suspects), "stem", "left_semi").select("token").toPandas()
    plain = plain[~plain.token.isin(words.token)].assign(score=0.0)
    words = pd.concat([words, plain]) if len(plain) else words

    def sorted_pair(table: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        keys = table.token.to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        return keys[order], table.score.to_numpy(float)[order]

    draft = Lexicon(*sorted_pair(words), *sorted_pair(stems), 0.0, 1.0, prevalence)
    hits = sample.mapInArrow(_rates(draft), "label int, words long, hits long").groupBy("label").agg(
        F.sum("words").alias("words"), F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("docs"), F.sum((F.col("hits") > 0).cast("int")).alias("hit_docs")
    )
    of = {r["label"]: r for r in hits.collect()}
    toxic, clean = of[1], of[0]
    rate = lambda r: (r["hits"] + 0.5) / (r["words"] + 1)
    cost = max(1e-4, np.log1p(-rate(clean)) - np.log1p(-min(0.5, rate(toxic))))
    scores = np.concatenate([draft.word_scores, draft.stem_scores])
    least = scores[scores > 0].min(initial=50.0)
    # A clean text of n tokens holds chance * n * exp(-score) passages of at least that score.
    touched = (clean["hit_docs"] + 0.5) / (clean["docs"] + 1)
    chance = min(1.0, -np.log1p(-min(touched, 0.999)) * np.exp(least) / max(1.0, clean["words"] / clean["docs"]))
    return Lexicon(draft.words, draft.word_scores, draft.stems, draft.stem_scores, float(cost), float(chance), float(prevalence))


def _scores(lexicon: Lexicon, words: np.ndarray, stems: np.ndarray) -> np.ndarray:
    """The lexicon's score of every token; zero for tokens it does not hold."""

    def found(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(table):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return table[at] == keys, at

    out = np.zeros(len(words))
    known, at = found(stems, lexicon.stems)
    out[known] = lexicon.stem_scores[at[known]]
    known, at = found(words, lexicon.words)
    out[known] = lexicon.word_scores[at[known]]
    return out


def _rates(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, stem = _hashers()
        for batch in batches:
            for (row, words, rows), (_, stems, _) in zip(whole.chunks(batch.column(1)), stem.chunks(batch.column(1)), strict=True):
                hits = np.concatenate([[0], np.cumsum(_scores(lexicon, words, stems) > 0)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).slice(row, len(rows) - 1), pa.array(np.diff(rows)), pa.array(np.diff(hits[rows]))], ["label", "words", "hits"]
                )

    return run


def maximal_segments(at: np.ndarray, scores: np.ndarray, cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first token, last token, score) of a token sequence.

    `at` and `scores` list the tokens of positive score; every other token
    scores -cost.  This is the linear scan of Ruzzo and Tompa, which only has to
    stop at positive tokens.
    """
    open_segments: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum after
    total, last = 0.0, -1
    for token, score in zip(at.tolist(), scores.tolist(), strict=True):
        total -= cost * (token - last - 1)
        first, before, after = token, total, total + score
        while open_segments:
            k = len(open_segments) - 1
            while k >= 0 and open_segments[k][2] >= before:
                k -= 1
            if k < 0 or open_segments[k][3] >= after:
                break
            first, before = open_segments[k][0], open_segments[k][2]
            del open_segments[k:]
        open_segments.append((first, token, before, after))
        total, last = after, token
    return [(a, b, after - before) for a, b, before, after in open_segments]


def score_toxicity(docs: DataFrame, id_col: str, text_col: str, lexicon: Lexicon) -> DataFrame:
    """One row per document: its id, `score` and its significant toxic `passages`.

    A passage has the positions of its first and last word (counted from 0) and
    the number of passages as good expected by chance.  `score` is the likelihood
    that the document is toxic; texts without a passage, null and empty ones
    included, score the share of toxic documents among the labelled ones, at most 0.4.
    """
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)
    passages = "array<struct<first: int, last: int, by_chance: double>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, (whole, stem) = sent.value, _hashers()
        base = min(lexicon.prevalence, 0.4)
        for batch in batches:
            for (row, words, rows), (_, stems, _) in zip(whole.chunks(batch.column(1)), stem.chunks(batch.column(1)), strict=True):
                n = len(rows) - 1
                scores = _scores(lexicon, words, stems)
                hits = np.flatnonzero(scores > 0)
                bounds = np.searchsorted(hits, rows)
                evidence, found = np.zeros(n), [[] for _ in range(n)]
                for k in np.flatnonzero(np.diff(bounds)):
                    own = hits[bounds[k] : bounds[k + 1]]
                    length = rows[k + 1] - rows[k]
                    for first, last, score in maximal_segments(own - rows[k], scores[own], lexicon.cost):
                        by_chance = lexicon.chance * length * np.exp(-score)
                        if by_chance < EXPECTED_BY_CHANCE:
                            evidence[k] -= np.log(max(by_chance, 1e-300))
                            found[k].append({"first": first, "last": last, "by_chance": by_chance})
                score = 1 / (1 + (1 - base) / base * np.exp(-np.minimum(evidence, 500)))
                kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("by_chance", pa.float64())]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), pa.array(score), pa.array(found, kind)], [id_col, "score", "passages"])

    texts = docs.select(column(docs, id_col).cast("long").alias(id_col), column(docs, text_col).cast("string"))
    return texts.mapInArrow(run, f"`{id_col}` long, score double, passages {passages}")
