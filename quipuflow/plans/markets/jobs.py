"""Entry points for market analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from quipuflow.plans.markets import factor_models
from quipuflow.sources.sinks import write_tables
from quipuflow.sources.tables import ASSET_RETURNS


def compare_factor_models(
    spark: SparkSession, returns_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Compare both factor models out of sample and write the per-firm `selection` and `coefficients` tables."""
    split_returns = factor_models.split_chronologically(
        ASSET_RETURNS.read(spark, returns_path)
    )
    estimates = factor_models.estimate_training_coefficients(split_returns)
    return write_tables(
        spark,
        output_dir,
        selection=factor_models.select_models(
            factor_models.predict_returns(split_returns, estimates)
        ),
        coefficients=factor_models.explode_estimates(estimates),
    )
