"""Selection of k for k-means, and validation of cluster stability on a holdout set."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import permutations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode_outer

from quipuflow.operators.kmeans import (
    KMeansModel,
    clusters_under,
    fit_kmeans,
    fit_kmeans_range,
)
from quipuflow.operators.metrics import confusion_matrix
from quipuflow.operators.silhouette import silhouette_scores
from quipuflow.operators.splits import DEFAULT_SEED, with_holdout_flag
from quipuflow.staging import create_local_dataframe, ensure_min_partitions

MAX_CLUSTERS = 10
# The curves only need the cost for each k, which converges long before the cluster assignments do.
CURVE_TOLERANCE = 0.02
# Label alignment is a brute-force search over all permutations.
MAX_ALIGNED_CLUSTERS = 9


def fit_candidate_models(
    df: DataFrame,
    features: Sequence[str],
    max_k: int = MAX_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> list[KMeansModel]:
    """Fit one model for each k from 1 to `max_k`, capped at the number of distinct points."""
    return fit_kmeans_range(
        df, features, range(1, max_k + 1), seed=seed, tolerance=CURVE_TOLERANCE
    )


def elbow_curve(spark: SparkSession, models: Sequence[KMeansModel]) -> DataFrame:
    """Return each model's `k`, `centres` and `inertia` (sum of squared distances to the nearest centroid)."""
    curve = [(model.k, model.centres.tolist(), model.inertia) for model in models]
    return create_local_dataframe(
        spark, "k int, centres array<array<double>>, inertia double", curve
    )


def silhouette_curve(df: DataFrame, models: Sequence[KMeansModel]) -> DataFrame:
    """Return each model's mean `silhouette`, flagging the highest as `is_best` and breaking ties by smallest k.

    Models with a single cluster, or one cluster per distinct point, have no silhouette and are omitted.
    """
    models_by_k = {
        model.k: model for model in models if model.k > 1 and model.inertia > 0
    }
    curve = []
    if models_by_k:
        features = models[0].features
        labels = clusters_under(list(models_by_k.values()))
        labelled = ensure_min_partitions(df.select(*features)).select(
            "*", posexplode_outer(labels).alias("index", "cluster")
        )
        assignments = labelled.withColumn("k", lit(list(models_by_k))[col("index")])
        cluster_scores = silhouette_scores(assignments, "cluster", features, per="k")
        means = sorted(
            cluster_scores.groupBy("k")
            .agg(expr("sum(silhouette * members) / sum(members)"))
            .collect()
        )
        best_k, _ = max(means, key=lambda row: row[1])
        curve = [
            (k, models_by_k[k].centres.tolist(), mean, k == best_k) for k, mean in means
        ]
    schema = "k int, centres array<array<double>>, silhouette double, is_best boolean"
    return create_local_dataframe(df.sparkSession, schema, curve)


def cluster_quality_curves(
    df: DataFrame, features: Sequence[str], seed: int = DEFAULT_SEED
) -> dict[str, DataFrame]:
    """Compute the `elbow` and `silhouette` curves from the same fitted models."""
    models = fit_candidate_models(df, features, seed=seed)
    return {
        "elbow": elbow_curve(df.sparkSession, models),
        "silhouette": silhouette_curve(df, models),
    }


def align_labels(
    df: DataFrame, original_col: str, refit_col: str, k: int
) -> tuple[list[int], float | None]:
    """Return the permutation of `refit_col` labels that best matches `original_col`, and the resulting label MSE."""
    if k > MAX_ALIGNED_CLUSTERS:
        raise ValueError(
            f"Labels can be aligned for at most {MAX_ALIGNED_CLUSTERS} clusters."
        )
    counts = np.zeros((k, k))
    for refit_label, original_label, count in (
        df.groupBy(refit_col, original_col).count().collect()
    ):
        counts[refit_label, original_label] = count
    label_mapping = max(
        permutations(range(k)),
        key=lambda permutation: counts[range(k), permutation].sum(),
    )
    squared_errors = np.subtract.outer(label_mapping, range(k)) ** 2
    return list(label_mapping), (
        float((counts * squared_errors).sum() / counts.sum()) if counts.any() else None
    )


def holdout_stability(
    clustered: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    fraction: Fraction,
    stratified: bool,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Refit on the training split and align the new cluster labels with `cluster_no` on the holdout rows.

    Returns each row's features, `is_test`, `refit_cluster` and `aligned_cluster`, plus the holdout `label_mse`.
    """
    split = with_holdout_flag(
        clustered, key, fraction, "cluster_no" if stratified else None, seed
    )
    refit_model = fit_kmeans(split.where("NOT is_test"), features, k, seed=seed)
    relabelled = split.withColumn("refit_cluster", refit_model.cluster())
    label_mapping, label_mse = align_labels(
        relabelled.where("is_test"), "cluster_no", "refit_cluster", k
    )
    return relabelled.select(
        key,
        *features,
        "cluster_no",
        "is_test",
        "refit_cluster",
        lit(label_mapping)[col("refit_cluster")].alias("aligned_cluster"),
        lit(label_mse).cast("double").alias("label_mse"),
    )


def holdout_confusion(stability: DataFrame, k: int) -> DataFrame:
    """Count the holdout rows of `holdout_stability` by original and aligned cluster, including zero counts."""
    return confusion_matrix(
        stability.where("is_test"), "cluster_no", "aligned_cluster", range(k)
    )
