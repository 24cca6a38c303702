"""Anomaly detection and near-duplicate search for procurement awards."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, desc, expr

from quipuflow.functions.numbers import fast_round
from quipuflow.operators.dbscan import NOISE, dbscan
from quipuflow.operators.neighbours import (
    nearest_neighbours,
    pairs_within,
    probe_k_distances,
)
from quipuflow.operators.ordering import with_row_number
from quipuflow.operators.splits import get_top_n_per_group
from quipuflow.plans.procurement.features import FEATURES
from quipuflow.staging import create_local_dataframe, materialize

RADIUS = 1.5
MIN_NEIGHBOURS = 5
# At this sample size, the probability that any estimate is off by two percentile points is below 1 in 5,000.
CURVE_SAMPLE_SIZE = 12_000


def _to_feature_points(awards: DataFrame, *extra_cols: str) -> DataFrame:
    return awards.select(
        col("tender_id").alias("id"), array(*FEATURES).alias("point"), *extra_cols
    )


def label_anomalies(
    awards: DataFrame, radius: float = RADIUS, min_neighbours: int = MIN_NEIGHBOURS
) -> DataFrame:
    """Run DBSCAN on `build_award_features` output, adding `is_core`, `cluster_no` and `is_anomaly` (noise points)."""
    clustered = dbscan(awards, "tender_id", list(FEATURES), [radius], min_neighbours)
    return clustered.drop("radius").withColumn("is_anomaly", col("cluster_no") == NOISE)


def compute_cluster_sizes(
    labelled: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count `awards` and `core_awards` per cluster. Anomalies are grouped under cluster -1."""
    return labelled.groupBy(*group_cols, "cluster_no").agg(
        count("*").alias("awards"), count_if("is_core").alias("core_awards")
    )


def sweep_radii(
    awards: DataFrame,
    radii_in_tenths: Sequence[int] = (5, 10, 13, 15),
    min_neighbours: int = MIN_NEIGHBOURS,
) -> DataFrame:
    """Count clusters and core, border and anomalous awards at each radius, using a single neighbour search."""
    radii = [(tenths, tenths / 10) for tenths in radii_in_tenths]
    features = awards.select("tender_id", *FEATURES)
    clustered = dbscan(
        features,
        "tender_id",
        list(FEATURES),
        [radius for _, radius in radii],
        min_neighbours,
    )
    non_noise_filter = f"FILTER (WHERE cluster_no != {NOISE})"
    totals = (
        compute_cluster_sizes(clustered, ["radius"])
        .groupBy("radius")
        .agg(
            expr(f"count(*) {non_noise_filter} AS clusters"),
            expr("sum(core_awards) AS core_count"),
            expr(f"sum(awards - core_awards) {non_noise_filter} AS border_count"),
            expr(f"sum(awards) FILTER (WHERE cluster_no = {NOISE}) AS anomaly_count"),
            expr(f"max(awards) {non_noise_filter} AS largest_cluster"),
        )
    )
    radii_df = create_local_dataframe(
        awards.sparkSession, "radius_tenths int, radius double", radii
    )
    return radii_df.join(totals, "radius", "left").drop("radius").fillna(0)


def get_top_anomalies_by_supplier(labelled: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each supplier's `top_n` anomalous awards by amount, with its anomaly count, total amount and rate."""
    awards = materialize(
        labelled.select("supplier_code", "tender_id", "amount", "is_anomaly")
    )
    totals = awards.groupBy("supplier_code").agg(
        count_if("is_anomaly").alias("supplier_anomalies"),
        expr("sum(amount) FILTER (WHERE is_anomaly) AS anomalous_amount"),
        expr("count_if(is_anomaly) / count(*) AS anomaly_rate"),
    )
    order_by = [desc("amount"), "tender_id"]
    top_anomalies = get_top_n_per_group(
        awards.where("is_anomaly"), ["supplier_code"], order_by, top_n, "amount_rank"
    )
    return top_anomalies.select(
        "supplier_code", "amount_rank", "tender_id", "amount"
    ).join(totals, "supplier_code")


def find_similar_pairs(awards: DataFrame, radius: float = 0.1) -> DataFrame:
    """Return all award pairs within `radius` in feature space, which may indicate split purchases."""
    return pairs_within(_to_feature_points(awards, "supplier_code"), radius).selectExpr(
        "a.id AS tender_a",
        "b.id AS tender_b",
        "distance",
        "a.supplier_code = b.supplier_code AS same_supplier",
    )


def compute_k_distance_curve(awards: DataFrame, k: int = MIN_NEIGHBOURS) -> DataFrame:
    """Return each award's distance to its k-th nearest neighbour (counting itself), ranked in ascending order."""
    distances = nearest_neighbours(_to_feature_points(awards), k).selectExpr(
        "id AS tender_id", f"near[{k - 1}].distance AS k_distance"
    )
    finite_distances = materialize(distances.where(col("k_distance") < float("inf")))
    return with_row_number(
        finite_distances, [fast_round(col("k_distance"), 9), "tender_id"], "curve_no"
    )


def estimate_k_distance_percentiles(
    awards: DataFrame, k: int = MIN_NEIGHBOURS, probes: int = CURVE_SAMPLE_SIZE
) -> DataFrame:
    """Estimate percentiles 1 to 99 of `compute_k_distance_curve` by comparing a random sample against all awards."""
    award_count = awards.count()
    percentiles = range(1, 100)
    curve = []
    if award_count >= k:
        distances = probe_k_distances(
            _to_feature_points(awards), award_count, k, probes
        )
        estimates = np.percentile(distances, percentiles, method="inverted_cdf")
        curve = [
            (percentile, estimate, award_count)
            for percentile, estimate in zip(percentiles, estimates)
        ]
    return create_local_dataframe(
        awards.sparkSession,
        "percent_point int, estimate double, tender_count bigint",
        curve,
    )
