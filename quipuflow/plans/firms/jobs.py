"""Entry points for firm analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from quipuflow.operators import cluster_quality
from quipuflow.operators.splits import DEFAULT_SEED
from quipuflow.plans.firms.ratios import (
    RISK_LEVELS,
    RISK_RATIOS,
    risk_segments,
    evaluate_risk_stability,
)
from quipuflow.sources.sinks import write_tables
from quipuflow.sources.tables import FIRMS


def segment_by_risk(
    spark: SparkSession,
    firms_path: str,
    output_dir: str,
    curves: bool = False,
    holdout: bool = False,
    seed: int = DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """Cluster firms into three risk levels and write the `firms` table.

    Set `curves` to also write `elbow` and `silhouette`, and `holdout` to write `stability` and `confusion`.
    """
    outputs = write_tables(
        spark, output_dir, firms=risk_segments(FIRMS.read(spark, firms_path), seed)
    )
    segmented_firms = outputs["firms"]
    if curves:
        outputs |= write_tables(
            spark,
            output_dir,
            **cluster_quality.cluster_quality_curves(segmented_firms, RISK_RATIOS, seed)
        )
    if holdout:
        outputs |= validate_risk_segments(segmented_firms, output_dir, seed)
    return outputs


def validate_risk_segments(
    segmented_firms: DataFrame, output_dir: str, seed: int = DEFAULT_SEED
) -> dict[str, DataFrame]:
    """Run holdout validation on the risk segments and write the `stability` table and `confusion` matrix."""
    stability = evaluate_risk_stability(segmented_firms, seed)
    confusion = cluster_quality.holdout_confusion(stability, RISK_LEVELS)
    return write_tables(
        segmented_firms.sparkSession,
        output_dir,
        stability=stability,
        confusion=confusion,
    )
