"""Detect and remove exact and near-duplicate documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, struct

from quipuflow.llm.minhash import MinHash
from quipuflow.llm.similar_texts import group_similar
from quipuflow.llm.workspace import join_texts


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near duplicates and return one row per `doc_id` with `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the cluster, and `kept` flags the document with that id.
    A text shorter than the shingle size is one shingle. A text that is null or has no words has no shingles and
    forms its own cluster. Rows with the same id are treated as one document, and rows with a null id are excluded.
    """
    clusters_df = group_similar(docs.select(col("doc_id").alias("id"), "text"), minhash)
    return clusters_df.selectExpr(
        "id AS doc_id",
        "n_shingles",
        "component AS component_id",
        "id = component AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate to one row per cluster (the smallest id), preserving all columns and all rows with a null id."""
    canonical_ids = find_near_duplicates(docs, minhash).where("kept").select("doc_id")
    canonical_df = join_texts(
        docs.select("doc_id", struct("*").alias("doc")), canonical_ids, "doc_id"
    )
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy("doc.text"))
    return (
        canonical_df.withColumn("copy", row_num)
        .where("copy = 1")
        .select("doc.*")
        .union(docs.where("doc_id IS NULL"))
    )
