"""Procurement analytics queries over the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quipuflow.plans.procurement import anomalies, features, jobs
from quipuflow.sources.tables import TENDERS
from quipuflow.staging import new_staging_path


def _load_award_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_award_features(TENDERS.load(spark, data_dir))


def procurement_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the anomaly detection job and return each valid award's DBSCAN cluster and anomaly flag."""
    outputs = jobs.find_anomalies(
        spark, TENDERS.location(data_dir), new_staging_path(spark, "anomalies")
    )
    return outputs["awards"].select(
        "tender_id", "supplier_code", "amount", "is_core", "cluster_no", "is_anomaly"
    )


def tender_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and standardised fraud features for each valid award."""
    return _load_award_features(spark, data_dir).select(
        "tender_id", *features.MEASURES, *features.FEATURES
    )


def tender_radius_pairs(
    spark: SparkSession, data_dir: str, radius: float = 0.1
) -> DataFrame:
    """Return all pairs of near-duplicate awards."""
    return anomalies.find_similar_pairs(_load_award_features(spark, data_dir), radius)


def tender_k_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact k-distance curve (k=5), whose knee suggests a DBSCAN radius."""
    return anomalies.compute_k_distance_curve(_load_award_features(spark, data_dir))


def tender_k_distance_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate k-distance percentiles (k=5) without shuffling the awards."""
    return anomalies.estimate_k_distance_percentiles(
        _load_award_features(spark, data_dir)
    )


def tender_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster and anomaly counts for several DBSCAN radii."""
    return anomalies.sweep_radii(_load_award_features(spark, data_dir))


def supplier_top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's top ten anomalous awards by amount."""
    return anomalies.get_top_anomalies_by_supplier(
        anomalies.label_anomalies(_load_award_features(spark, data_dir))
    )


def direct_award_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suppliers with a direct-award rate above 80%."""
    return features.find_high_direct_rate_suppliers(TENDERS.load(spark, data_dir))


def tender_mode_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return awards with missing categorical values imputed with the column mode."""
    return features.impute_categories(TENDERS.load(spark, data_dir))


def tender_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to four awards per supplier for auditing."""
    return features.sample_awards_for_audit(TENDERS.load(spark, data_dir))
