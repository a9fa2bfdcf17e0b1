"""Mixing of documents that lack an id, or have a column named like the operator's own."""

from pyspark.sql import functions as F

from marketlake.llm.mixing import mix_sources


def test_documents_without_ids_are_drawn_one_by_one(spark):
    docs = spark.range(20_000).selectExpr("cast(null AS long) AS doc_id", "concat('text ', id) AS text", "if(id % 4 = 0, 'a', 'b') AS source", "'mine' AS copy")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    mixed = mix_sources(docs, "doc_id", "source", weights)
    assert mixed.columns == ["doc_id", "text", "source", "copy", "copy_"]
    n = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert abs(n["a"] / sum(n.values()) - 0.5) < 0.03 and abs(sum(n.values()) - 20_000) < 600
    assert mixed.where("copy <> 'mine'").isEmpty()
    assert mixed.select(F.spark_partition_id()).distinct().count() > 1
