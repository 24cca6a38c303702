"""Firm analytics queries over the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quipuflow.plans.firms import jobs, ratios
from quipuflow.sources.tables import FIRMS
from quipuflow.staging import new_staging_path


def stock_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the risk segmentation job and return the stored firms with their risk levels."""
    return jobs.segment_by_risk(
        spark, FIRMS.location(data_dir), new_staging_path(spark, "risk")
    )["firms"]


def stock_holdout_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each firm's risk level with the level from a model refitted with 10% of firms held out."""
    segmented_firms = ratios.risk_segments(FIRMS.load(spark, data_dir))
    return jobs.validate_risk_segments(
        segmented_firms, new_staging_path(spark, "risk-stability")
    )["stability"]


def stock_cluster_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and silhouette scores for 1 to 10 clusters to help choose the number of risk levels."""
    return ratios.compute_risk_cluster_curves(FIRMS.load(spark, data_dir))


def firm_ratio_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster firms into two groups by liquidity, leverage and return on equity."""
    return ratios.cluster_by_health(FIRMS.load(spark, data_dir))


def firm_centroid_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each firm's Euclidean distance from the overall centroid."""
    return ratios.compute_centroid_distances(FIRMS.load(spark, data_dir))


def sector_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores that measure how well sectors separate firms by risk."""
    return ratios.compute_sector_silhouettes(FIRMS.load(spark, data_dir))


def beta_frequency_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of beta using a bin width of 0.01."""
    return ratios.compute_beta_frequency_polygon(FIRMS.load(spark, data_dir))
