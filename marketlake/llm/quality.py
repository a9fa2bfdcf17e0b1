"""Quality classifier: logistic regression over hashed word n-grams.

Weights are learnt with follow-the-regularised-leader updates (FTRL-Proximal),
which keep rare n-grams at exactly zero.  A document is scored as the sparse dot
product of its n-gram counts with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import column
from .labelled import labelled_sample
from .words import WHITE_SPACE, WordHasher, mix

BUCKETS = 1 << 18
#: Stands for a word that repeats the one before it, so repetition is learnt once for all words.
_AGAIN = np.uint64(0xA6A1A6A1A6A1A6A1)
_LETTERS_DIGITS = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())


def _ngrams(words: np.ndarray, rows: np.ndarray, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the unigrams and bigrams of each row, and the row of each."""
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    together = owner[1:] == owner[:-1]
    read = words.copy()
    read[1:][together & (words[1:] == words[:-1])] = _AGAIN
    pairs = mix(read[:-1] * np.uint64(3) + read[1:])[together]
    grams = np.concatenate([read, pairs]) + np.uint64(salt)
    return (mix(grams) % np.uint64(BUCKETS)).astype(np.int32), np.concatenate([owner, owner[1:][together]])


class Features:
    """N-grams of the words of a text and of its punctuation runs."""

    def __init__(self):
        self.words = WordHasher(fold=False)
        self.marks = WordHasher(separators=WHITE_SPACE + _LETTERS_DIGITS)

    def chunks(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first row, rows, bucket, row within the chunk) of every n-gram."""
        for (row, words, rows), (_, marks, mark_rows) in zip(self.words.chunks(texts), self.marks.chunks(texts), strict=True):
            a, of_a = _ngrams(words, rows, 1)
            b, of_b = _ngrams(marks, mark_rows, 2)
            yield row, len(rows) - 1, np.concatenate([a, b]), np.concatenate([of_a, of_b])


@dataclass(frozen=True)
class Training:
    """Settings of the fit; `rows` bounds the labelled documents it reads."""

    rows: int = 20_000
    epochs: int = 2
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1


def _fit(settings: Training):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        features = Features()
        for batch in batches:
            labels = batch.column(2).to_numpy(zero_copy_only=False)
            for row, n, buckets, owner in features.chunks(batch.column(1)):
                order = np.argsort(owner, kind="stable")
                ends = np.searchsorted(owner[order], np.arange(n + 1))
                buckets = buckets[order]
                for k in range(n):
                    at, counts = np.unique(buckets[ends[k] : ends[k + 1]], return_counts=True)
                    examples.append((at, counts / np.sqrt(max(1, counts.sum())), labels[row + k]))
        z, n2, bias_z, bias_n = np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 0.0
        weigh = lambda z, n: -np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0) / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2)
        for _ in range(settings.epochs):
            for at, values, label in examples:
                w, bias = weigh(z[at], n2[at]), weigh(bias_z, bias_n)
                miss = 1 / (1 + np.exp(-np.clip(bias + w @ values, -30, 30))) - label
                g = miss * values
                z[at] += g - (np.sqrt(n2[at] + g * g) - np.sqrt(n2[at])) / settings.alpha * w
                n2[at] += g * g
                bias_z += miss - (np.sqrt(bias_n + miss * miss) - np.sqrt(bias_n)) / settings.alpha * bias
                bias_n += miss * miss
        w = weigh(z, n2)
        kept = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(kept, -1)), pa.array(np.append(w[kept], weigh(bias_z, bias_n)))], ["bucket", "weight"]
        )

    return run


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, settings: Training = Training()) -> np.ndarray:
    """Learn weights for label 1; the last entry is the bias.

    The sample is bounded by `settings.rows`, so one task can read it in a fixed
    order.  Without labelled rows every weight is zero and every score 0.5.
    """
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, settings.rows)
    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id")
    weights = np.zeros(BUCKETS + 1)
    for bucket, weight in ordered.mapInArrow(_fit(settings), "bucket long, weight double").collect():
        weights[bucket] = weight
    return weights


def score_quality(docs: DataFrame, id_col: str, text_col: str, weights: np.ndarray) -> DataFrame:
    """One row per document: its id and `score`, the likelihood of label 1.

    Null and empty texts score by the bias alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, w = Features(), sent.value
        for batch in batches:
            for row, n, buckets, owner in features.chunks(batch.column(1)):
                sums, sizes = np.bincount(owner, w[buckets], n), np.bincount(owner, minlength=n)
                score = 1 / (1 + np.exp(-np.clip(w[-1] + sums / np.sqrt(np.maximum(sizes, 1)), -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), pa.array(score)], [id_col, "score"])

    texts = docs.select(column(docs, id_col).cast("long").alias(id_col), column(docs, text_col).cast("string"))
    return texts.mapInArrow(run, f"`{id_col}` long, score double")
