"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import column

_SLICES = 1 << 20


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int) -> DataFrame:
    """(id, text, label) of about `rows` labelled documents, picked by a hash of the id.

    All of them if there are no more than `rows`.  Null ids and labels are left
    out; an id labelled twice takes its larger label.
    """
    known = (
        labels.select(column(labels, id_col).cast("long").alias("id"), column(labels, label_col).cast("int").alias("label"))
        .where("id is not null and label is not null")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    share = min(1.0, rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(_SLICES)) < int(share * _SLICES))
    texts = docs.select(column(docs, id_col).cast("long").alias("id"), column(docs, text_col).cast("string").alias("text"))
    # At most about `rows` narrow rows, whatever the size of the corpus.
    return texts.join(F.broadcast(known), "id").select("id", "text", "label")
