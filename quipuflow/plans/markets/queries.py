"""Market analytics queries over the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quipuflow.plans.markets import factor_models, jobs, risk
from quipuflow.sources.tables import ASSET_RETURNS, FIRMS
from quipuflow.staging import new_staging_path


def factor_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model comparison job and return each firm's test errors, selected model and forecast."""
    output_dir = new_staging_path(spark, "factor-models")
    return jobs.compare_factor_models(
        spark, ASSET_RETURNS.location(data_dir), output_dir
    )["selection"]


def factor_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models on the first 80% of each firm's history and predict returns for every day."""
    split_returns = factor_models.split_chronologically(
        ASSET_RETURNS.load(spark, data_dir)
    )
    return factor_models.predict_returns(
        split_returns, factor_models.estimate_training_coefficients(split_returns)
    )


def factor_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each firm's alpha and factor loadings, with significance tests and confidence intervals."""
    return factor_models.estimate_coefficients(ASSET_RETURNS.load(spark, data_dir))


def factor_fit_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance, F-test, information criteria and conditioning of each firm's fitted models."""
    return factor_models.compute_fit_diagnostics(ASSET_RETURNS.load(spark, data_dir))


def factor_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each firm's residuals for autocorrelation and normality."""
    return factor_models.compute_residual_diagnostics(
        ASSET_RETURNS.load(spark, data_dir)
    )


def pooled_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the one- and three-factor models on the pooled returns of all firms."""
    return factor_models.estimate_pooled_coefficients(
        ASSET_RETURNS.load(spark, data_dir)
    )


def asset_sharpe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each firm's Sharpe ratio and the corresponding market Sharpe ratio."""
    return risk.compute_sharpe_ratios(ASSET_RETURNS.load(spark, data_dir))


def asset_factor_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each firm's covariance and correlation matrices."""
    return risk.compute_factor_covariances(ASSET_RETURNS.load(spark, data_dir))


def asset_return_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of each firm's returns and factors."""
    return risk.describe_returns(ASSET_RETURNS.load(spark, data_dir))


def asset_return_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of each firm's returns and the market's returns, using 15 equal-width bins."""
    return risk.compute_return_histograms(ASSET_RETURNS.load(spark, data_dir))


def sector_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily returns by sector."""
    return risk.summarize_sector_returns(
        ASSET_RETURNS.load(spark, data_dir), FIRMS.load(spark, data_dir)
    )
