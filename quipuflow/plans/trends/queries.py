"""Trend classification queries over the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quipuflow.operators.training import Classifier
from quipuflow.plans.trends import jobs, patterns
from quipuflow.sources.tables import ASSET_RETURNS, PRICE_WINDOWS
from quipuflow.staging import new_staging_path


def _train_model(spark: SparkSession, data_dir: str) -> Classifier:
    return patterns.train_trend_network(
        patterns.filter_complete_patterns(PRICE_WINDOWS.load(spark, data_dir))
    )


def price_trend_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return the probability of a rising trend for each complete pattern."""
    return jobs.train_trend_model(
        spark, PRICE_WINDOWS.location(data_dir), new_staging_path(spark, "trend")
    )["scores"]


def asset_trend_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network on the labelled patterns and predict the trend of every ten-day window for each firm."""
    return patterns.score_histories(
        ASSET_RETURNS.load(spark, data_dir), _train_model(spark, data_dir)
    )


def trend_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend network's loss and accuracy for each training epoch."""
    return _train_model(spark, data_dir).history(spark)


def price_sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each firm's price history into ten-day sliding windows for use as model inputs."""
    return patterns.build_sliding_patterns(ASSET_RETURNS.load(spark, data_dir))
