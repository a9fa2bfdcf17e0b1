"""Document fingerprints: threshold-scaled sketches of character shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so
its size follows the text and sketches of very unequal texts stay comparable.
Texts too short to have FLOOR such hashes keep their FLOOR smallest instead;
tiny ones thus keep everything.  Both rules depend on the hashes alone, so the
sketch of two texts together is the merge of their sketches.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import column
from .words import WordHasher

SHINGLE_BYTES = 12
#: Share of all shingle hashes that a sketch retains.
FRACTION = 1 / 32
FLOOR = 32
_BITS = 48
_LIMIT = int(FRACTION * (1 << _BITS))


def _retained(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values that the two rules keep."""
    low = np.unique(values[values < _LIMIT])
    return low if len(low) >= FLOOR else np.unique(values)[:FLOOR]


def _reach(sketch: np.ndarray) -> int:
    """Below this value the sketch holds every hash of its text."""
    if len(sketch) < FLOOR:
        return 1 << _BITS
    return max(_LIMIT, int(sketch[-1]) + 1)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of both texts' shingles together."""
    reach = min(_reach(a), _reach(b))
    both = np.concatenate([a, b])
    return _retained(both[both < reach])


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the other text holds, 0 to 1.

    Two empty sketches are alike (1); an empty and a filled one are not (0).
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    reach = min(_reach(a), _reach(b))
    a, b = a[: np.searchsorted(a, reach)], b[: np.searchsorted(b, reach)]
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0.0
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return float((b[at] == a).mean())


class Sketcher(WordHasher):
    """Sketches of whole texts; a text shorter than a shingle is one shingle."""

    def __init__(self):
        super().__init__(separators=b"", fold=False)

    def _hash(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the shingles of every text; a short text has one, an empty text none."""
        sizes = np.diff(offsets)
        counts = np.where(sizes >= SHINGLE_BYTES, sizes - SHINGLE_BYTES + 1, sizes > 0)
        rows = np.concatenate([[0], np.cumsum(counts)])
        first = np.arange(rows[-1]) + np.repeat(offsets[:-1] - rows[:-1], counts)
        last = np.minimum(first + SHINGLE_BYTES, np.repeat(offsets[1:], counts))
        return self.spans(data, first, last) >> np.uint64(64 - _BITS), rows

    def sketches(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for _, grams, rows in self.chunks(texts):
            at = np.flatnonzero(grams < _LIMIT)
            low, bounds = grams[at], np.searchsorted(at, rows)
            for k in range(len(rows) - 1):
                sketch = np.unique(low[bounds[k] : bounds[k + 1]])
                yield sketch if len(sketch) >= FLOOR else _retained(grams[rows[k] : rows[k + 1]])


def encode(sketch: np.ndarray) -> str:
    """Base64 of the sorted hashes, six bytes each."""
    return base64.b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def decode(text: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (2, 0))).view(">u8").ravel().astype(np.uint64)


def fingerprint(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document: its id and fingerprint.  Null texts count as empty, with an empty fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = Sketcher()
        for batch in batches:
            prints = [encode(s) for s in sketcher.sketches(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string())], [id_col, "fingerprint"])

    texts = docs.select(column(docs, id_col).cast("long").alias(id_col), column(docs, text_col).cast("string"))
    return texts.mapInArrow(run, f"`{id_col}` long, fingerprint string")


def with_next_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text, next_text): every document beside the one with the next smaller id.

    The smallest id is followed by the largest.  Null texts read as empty; null
    ids sort below all others and repeated ids by a hash of their text.  The
    documents are cut into runs of neighbouring ids, and each run also receives
    the first document of the run after it, so texts are shuffled once.
    """
    spark = docs.sparkSession
    texts = docs.select(
        column(docs, id_col).cast("long").alias("id"), F.coalesce(column(docs, text_col).cast("string"), F.lit("")).alias("text")
    ).withColumn("at", F.coalesce("id", F.lit(-(2**63))).cast("double"))
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(texts.approxQuantile("at", [k / runs for k in range(1, runs)], 1 / (4 * runs)) if runs > 1 else []))
    cut = Bucketizer(splits=[-float("inf"), *bounds, float("inf")], inputCol="at", outputCol="run")
    texts = cut.transform(texts) if bounds else texts.withColumn("run", F.lit(0.0))
    # One row per run: the order of its first document.
    order = F.struct(F.coalesce("id", F.lit(-(2**63))).alias("at"), F.xxhash64("text").alias("tie"))
    heads = texts.groupBy("run").agg(F.max(order).alias("head")).orderBy(F.desc("run")).collect()
    guests = [(h["head"]["at"], h["head"]["tie"], float(heads[k - 1]["run"])) for k, h in enumerate(heads)]
    guests = spark.createDataFrame(guests, "at long, tie long, guest_of double")
    texts = texts.drop("at").withColumn("o", order).select("id", "text", "run", "o.at", "o.tie")
    hosted = texts.join(F.broadcast(guests), ["at", "tie"], "left")
    hosted = hosted.select("id", "text", "at", "tie", F.explode(F.array_compact(F.array(
        F.struct("run", F.lit(False).alias("guest")),
        F.when(F.col("guest_of").isNotNull(), F.struct(F.col("guest_of").alias("run"), F.lit(True).alias("guest"))),
    ))).alias("place")).select("id", "text", "at", "tie", "place.*")
    following = Window.partitionBy("run").orderBy("guest", F.desc("at"), F.desc("tie"))
    return hosted.withColumn("next_text", F.lead("text").over(following)).where(~F.col("guest")).select("id", "text", "next_text")


def compare_with_edits(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Fingerprints of every text and of an edited copy, with their likeness.

    The edit replaces the last third of the code points (rounded down) by the
    first as many of the next document in descending id order.
    """
    n, third = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    pairs = with_next_text(docs, id_col, text_col).select("id", "text", edited.alias("edited"), "next_text", n.cast("long").alias("n_chars"))
    schema = f"`{id_col}` long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = Sketcher()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                own, edited, following = (list(sketcher.sketches(part.column(k))) for k in (1, 2, 3))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(4),
                        part.column(5),
                        pa.array(map(encode, own), pa.string()),
                        pa.array(map(encode, edited), pa.string()),
                        pa.array(map(containment, own, edited), pa.float64()),
                        pa.array(map(containment, own, following), pa.float64()),
                    ],
                    ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    return pairs.withColumn("edited_sha256", F.sha2("edited", 256)).mapInArrow(run, schema)
