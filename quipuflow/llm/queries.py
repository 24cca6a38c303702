"""Queries that run each operator on the standard tables with its production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2

from quipuflow.llm import quality_classifier, quality_rules, token_counts, toxicity
from quipuflow.llm.byte_pairs import BytePairCodec, encode_documents
from quipuflow.llm.decontamination import find_contamination
from quipuflow.llm.labelled import in_fold
from quipuflow.llm.near_duplicates import find_near_duplicates
from quipuflow.llm.repeated_passages import find_repeated_passages
from quipuflow.llm.tables import BENCHMARK, CORPUS, LABELS
from quipuflow.staging import ensure_min_partitions

# (number of folds, holdout fold). The holdout is excluded from training so that accuracy can be measured on it.
TOXICITY_HOLDOUT = 4, 2
QUALITY_HOLDOUT = 5, 0


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(CORPUS.load(spark, data_dir))


def quality_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document on length, repetition and distance from its language's reference histograms."""
    docs = _load_documents(spark, data_dir)
    return quality_rules.apply_quality_rules(docs, quality_rules.fit_references(docs))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests for verifying both steps."""
    codec = BytePairCodec.load(spark)
    return encode_documents(_load_documents(spark, data_dir), codec).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(codec.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals, quantiles and the tokens retained at each length limit."""
    histogram = token_counts.length_histogram(
        _load_documents(spark, data_dir), BytePairCodec.load(spark)
    )
    return histogram.withColumn("quantiles", token_counts.quantiles_at_length())


def toxicity_model(
    spark: SparkSession,
    data_dir: str,
    training: toxicity.Training = toxicity.Training(),
) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout fold."""
    labels = LABELS.load(spark, data_dir).where(~in_fold(*TOXICITY_HOLDOUT))
    return toxicity.fit_toxicity(CORPUS.load(spark, data_dir), labels, training)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    scores = toxicity.score_documents(
        _load_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", in_fold(*TOXICITY_HOLDOUT).alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality."""
    labels = LABELS.load(spark, data_dir).where(~in_fold(*QUALITY_HOLDOUT))
    model = quality_classifier.fit_quality(CORPUS.load(spark, data_dir), labels)
    scores = quality_classifier.score_documents(_load_documents(spark, data_dir), model)
    return scores.select(
        "doc_id", in_fold(*QUALITY_HOLDOUT).alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group."""
    return find_near_duplicates(_load_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains, verbatim or paraphrased."""
    return find_contamination(
        _load_documents(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the long passages that appear in an earlier document."""
    return find_repeated_passages(_load_documents(spark, data_dir))
