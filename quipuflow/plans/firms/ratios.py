"""Risk segmentation, ratio clustering and distance metrics for firms. Ratios are used unscaled throughout."""

from collections.abc import Collection
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, expr, get, lit, sqrt

from quipuflow.functions.numbers import all_finite
from quipuflow.operators.cluster_quality import (
    cluster_quality_curves,
    holdout_stability,
)
from quipuflow.operators.kmeans import fit_kmeans
from quipuflow.operators.silhouette import silhouette_scores
from quipuflow.operators.splits import DEFAULT_SEED
from quipuflow.operators.statistics import compute_frequency_polygon
from quipuflow.staging import create_local_dataframe, materialize_summary

RISK_RATIOS = ("beta", "leverage", "sales_volatility")
RISK_LEVELS = 3
HOLDOUT_FRACTION = Fraction(1, 10)

# Maps each financial health ratio to the number of decimal places used to round its centroid value.
HEALTH_RATIOS = {"liquidity": 2, "leverage": 2, "roe": 4}
CENTROID_NAME = "Centroide"


def _filter_complete_firms(firms: DataFrame, ratios: Collection[str]) -> DataFrame:
    return firms.where(all_finite(ratios)).select("firm_id", *ratios)


def risk_segments(firms: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign firms with all three risk ratios to clusters 0 (low risk) to 2 (high risk), ordered by mean beta."""
    complete_firms = _filter_complete_firms(firms, RISK_RATIOS)
    model = fit_kmeans(complete_firms, RISK_RATIOS, RISK_LEVELS, seed=seed)
    return complete_firms.withColumn(
        "cluster_no", model.ordered_by(model.means[:, 0]).cluster()
    )


def compute_risk_cluster_curves(
    firms: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the centroids, inertia, silhouette score and `is_best` flag for each number of risk clusters."""
    curves = cluster_quality_curves(
        _filter_complete_firms(firms, RISK_RATIOS), RISK_RATIOS, seed
    )
    return (
        curves["elbow"]
        .join(curves["silhouette"].drop("centres"), "k", "left")
        .fillna({"is_best": False})
    )


def evaluate_risk_stability(
    segmented_firms: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Refit the risk clusters on 90% of firms and check how well they reproduce the held-out firms' labels."""
    stability = holdout_stability(
        segmented_firms,
        "firm_id",
        RISK_RATIOS,
        RISK_LEVELS,
        HOLDOUT_FRACTION,
        False,
        seed,
    )
    return stability.drop(*RISK_RATIOS)


def cluster_by_health(
    firms: DataFrame, k: int = 2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster firms that have all three health ratios, adding `cluster_no` and the cluster mean as `centre`."""
    complete_firms = _filter_complete_firms(firms, HEALTH_RATIOS)
    model = fit_kmeans(complete_firms, list(HEALTH_RATIOS), k, seed=seed)
    centroids = lit(model.means.tolist()).cast("array<array<double>>")
    return complete_firms.withColumn("cluster_no", model.cluster()).withColumn(
        "centre", get(centroids, "cluster_no")
    )


def compute_centroid_distances(firms: DataFrame) -> DataFrame:
    """Compute each firm's Euclidean distance from the overall centroid and append the centroid as a row."""
    complete_firms = _filter_complete_firms(firms, HEALTH_RATIOS)
    # Round to 12 decimal places first so floating-point summation error cannot affect half-even rounding of ties.
    centroid = complete_firms.agg(
        *(
            bround(F.round(avg(name), 12), scale)
            for name, scale in HEALTH_RATIOS.items()
        )
    ).first()
    squared_diffs = (
        (col(name) - lit(mean)) ** 2 for name, mean in zip(HEALTH_RATIOS, centroid)
    )
    distances = complete_firms.select(
        col("firm_id").cast("string").alias("firm"),
        *HEALTH_RATIOS,
        sqrt(sum(squared_diffs)).alias("distance")
    )
    centroid_rows = [] if None in tuple(centroid) else [(CENTROID_NAME, *centroid, 0.0)]
    return distances.unionByName(
        create_local_dataframe(firms.sparkSession, distances.schema, centroid_rows)
    )


def compute_sector_silhouettes(firms: DataFrame) -> DataFrame:
    """Compute per-sector and overall mean silhouette scores on the risk ratios, treating sectors as clusters."""
    complete_firms = firms.where(col("sector").isNotNull() & all_finite(RISK_RATIOS))
    sector_scores = materialize_summary(
        silhouette_scores(complete_firms, "sector", RISK_RATIOS)
    )
    overall_score = sector_scores.agg(
        expr("sum(silhouette * members) / sum(members)")
    ).first()[0]
    return sector_scores.withColumnRenamed("members", "firm_count").withColumn(
        "overall_silhouette", lit(overall_score).cast("double")
    )


def compute_beta_frequency_polygon(
    firms: DataFrame, max_beta: float = 2.5, bins_per_unit: int = 100
) -> DataFrame:
    """Count firms per beta bin, excluding values above `max_beta`."""
    polygon = compute_frequency_polygon(
        firms.where(col("beta") <= max_beta), "beta", bins_per_unit
    )
    return polygon.withColumnRenamed("value_count", "firm_count")
