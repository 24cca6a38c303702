"""Job entry points for trend classification."""

from pyspark.sql import DataFrame, SparkSession

from quipuflow.operators.splits import DEFAULT_SEED
from quipuflow.operators.training import Classifier
from quipuflow.plans.trends import patterns
from quipuflow.sources.sinks import write_tables
from quipuflow.sources.tables import ASSET_RETURNS, PRICE_WINDOWS


def train_trend_model(
    spark: SparkSession, windows_path: str, output_dir: str, seed: int = DEFAULT_SEED
) -> dict[str, DataFrame]:
    """Train the trend network and write the `model` weights, `epochs` history and `scores` of complete patterns."""
    complete_patterns = patterns.filter_complete_patterns(
        PRICE_WINDOWS.read(spark, windows_path)
    )
    model = patterns.train_trend_network(complete_patterns, seed)
    return write_tables(
        spark,
        output_dir,
        model=model.weight_table(spark),
        epochs=model.history(spark),
        scores=patterns.score_patterns(complete_patterns, model),
    )


def score_asset_trends(
    spark: SparkSession, returns_path: str, model_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Score each firm's price history with the model saved in `model_dir` and write the `trends` table."""
    model = Classifier.from_weight_table(
        patterns.NETWORK, spark.read.parquet(f"{model_dir}/model")
    )
    trends = patterns.score_histories(ASSET_RETURNS.read(spark, returns_path), model)
    return write_tables(spark, output_dir, trends=trends)
