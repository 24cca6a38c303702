"""Prepare documents for training: filter toxic text, deduplicate documents and passages, decontaminate, and tokenize.

`sf_dir` is a directory containing the Parquet tables `documents`, `labels` and `benchmark`. To run as a job:

    spark-submit --conf spark.checkpoint.dir=<shared directory> corpus_pipeline.py <sf_dir> <new output directory>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from quipuflow.llm.byte_pairs import BytePairCodec, encode_documents
from quipuflow.llm.decontamination import drop_contaminated
from quipuflow.llm.near_duplicates import drop_near_duplicates
from quipuflow.llm.queries import toxicity_model
from quipuflow.llm.repeated_passages import drop_repeated_passages
from quipuflow.llm.tables import BENCHMARK, CORPUS
from quipuflow.llm.toxicity import Training, drop_toxic
from quipuflow.session import build_session
from quipuflow.staging import ensure_min_partitions, stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table. Null and empty texts are kept."""
    return drop_toxic(
        ensure_min_partitions(docs),
        toxicity_model(spark, sf_dir, Training(every_row=True)),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest ID per group. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that also appear in a document with a lower ID, and drop documents this leaves empty."""
    return drop_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as `token_ids` (empty for null text) and add the SHA-256 digest of the decoded bytes."""
    codec = BytePairCodec.load(spark)
    return encode_documents(docs, codec).withColumn(
        "decoded_sha256", sha2(codec.decode("token_ids"), 256)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared checkpoint directory."""
    docs = CORPUS.load(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("sf_dir")
    parser.add_argument("output_dir")
    options = parser.parse_args()
    run(build_session(), options.sf_dir).write.parquet(options.output_dir)
