"""The corpus operators with production parameters, over the tables of one folder.

Each job takes the session and the folder that holds `documents.parquet`,
`labels.parquet`, `pages.parquet` and `benchmark.parquet`, and reads the whole
table it is meant for.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontamination import leaked_items
from .fingerprints import compare_with_edits
from .frames import shared_folder
from .line_dedup import drop_repeated_lines
from .main_text import extract_main_text
from .mixing import mix_sources, tempered_weights
from .near_duplicates import near_duplicates
from .personal_data import KINDS, find_personal_data, fit_potentials
from .quality import fit_quality, score_quality
from .resampling import resample
from .simhash import simhash_groups
from .toxicity import Lexicon, fit_toxicity, score_toxicity
from .warc import read_warc, write_warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    shared_folder(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as WARC and list the records as read back from the archives."""
    path = f"{shared_folder(spark)}/warc-{uuid.uuid4().hex}"
    write_warc(_table(spark, folder, "pages"), path, "page_id", "url", "html")
    return read_warc(spark, path, payload=False).select(
        F.expr("try_cast(record_id as long)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.expr("try_cast(refers_to as long)").alias("refers_to"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the certain spans, their digest, and all spans."""
    docs = _table(spark, folder, "documents")
    found = find_personal_data(docs, "doc_id", "text", fit_potentials(docs, "doc_id", "text"))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    ordered = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], rank(s), s["end"], s["kind"])))
    listed = lambda spans: F.array_join(F.transform(ordered(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed("certain"), 256).alias("base_sha256"), listed(F.concat("certain", "added")).alias("spans")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs, directly or through others."""
    return near_duplicates(_table(spark, folder, "documents"), "doc_id", "text", words=2, percent=80)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents remixed so that each source counts by the square root of its size, shuffled."""
    docs = _table(spark, folder, "documents")
    return mix_sources(docs, "doc_id", "source", tempered_weights(docs, "source"))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """The toxic lexicon from the labels outside the held-out fold (0 of 5)."""
    return fit_toxicity(docs, labels.where(_fold(5) != 0), "doc_id", "text", "toxic")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, with its toxic passages; `held_out` documents taught nothing."""
    docs = _table(spark, folder, "documents")
    scored = score_toxicity(docs, "doc_id", "text", learn_toxicity(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, also with other numbers, names or units."""
    leaks = leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), "doc_id", "text", "item_id", "text")
    return leaks.withColumnRenamed("id", "doc_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return compare_with_edits(_table(spark, folder, "documents"), "doc_id", "text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality; `held_out` documents taught nothing."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    weights = fit_quality(docs, labels.where(_fold(4) != 2), "doc_id", "text", "quality")
    scored = score_quality(docs, "doc_id", "text", weights)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(_table(spark, folder, "pages"), "page_id", "url", "html")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one repeats, exactly or but for one word."""
    return drop_repeated_lines(_table(spark, folder, "documents"), "doc_id", "text")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 64-bit SimHash fingerprints differ in at most three bits, directly or through others."""
    return simhash_groups(_table(spark, folder, "documents"), "doc_id", "text", words=3, radius=3)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weights of all documents towards the benchmark texts, and the 5 % drawn by them in order."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), "doc_id", "text", "text").select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
