"""Prepare a training corpus: every stage works on what the one before it kept.

`run` applies STAGES to the documents of a folder.  A stage takes the session,
the documents so far and the folder with the side tables, and returns documents
with the same columns; the last one adds the number of each copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.decontamination import leaked_items
from marketlake.llm.frames import shared_folder, small_side
from marketlake.llm.jobs import learn_toxicity
from marketlake.llm.line_dedup import drop_repeated_lines
from marketlake.llm.mixing import mix_sources, tempered_weights
from marketlake.llm.near_duplicates import near_duplicates
from marketlake.llm.toxicity import score_toxicity


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ones; those without an id stay."""
    return docs.join(small_side(rejected.select("doc_id").distinct().checkpoint()), "doc_id", "left_anti").select(docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    shared_folder(spark)
    lexicon = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, score_toxicity(docs, "doc_id", "text", lexicon).where("score >= 0.5"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out of the texts, and drop documents of which nothing else is left."""
    shared_folder(spark)
    counts = "lines before", "lines removed"
    cleaned = drop_repeated_lines(docs, "doc_id", "text", counts=counts)
    left = cleaned.where("`lines removed` = 0 or trim(text) <> ''").drop(*counts)
    return left.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    shared_folder(spark)
    return _without(docs, near_duplicates(docs, "doc_id", "text", words=5, percent=80).where("not kept"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    shared_folder(spark)
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, leaked_items(docs, items, "doc_id", "text", "item_id", "text").withColumnRenamed("id", "doc_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and shuffle documents so that each source counts by the square root of its size."""
    shared_folder(spark)
    return mix_sources(docs, "doc_id", "source", tempered_weights(docs, "source"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
