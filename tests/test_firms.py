import math

import numpy as np
from pyspark.sql.functions import expr

from quipuflow.operators.cluster_quality import fit_candidate_models
from quipuflow.plans.firms import jobs, queries, ratios
from quipuflow.sources.tables import FIRMS
from tests import brute_force
from tests.support import (
    approx,
    create_dataframe,
    to_sorted_pandas,
    run_sql,
    collect_tuples,
)

FIVE_FIRMS = [
    (1.0, 0.2, 0.02),
    (1.2, 0.7, 0.05),
    (1.5, 1.0, 0.10),
    (2.0, 1.2, 0.15),
    (1.8, 2.0, 0.20),
]


def create_firms_df(spark):
    rows = [
        (i, None, None, debt, None, liquidity, roe)
        for i, (liquidity, debt, roe) in enumerate(FIVE_FIRMS)
    ]
    return create_dataframe(
        spark, FIRMS.schema, rows + [(9, None, None, math.nan, None, 1.0, 1.0)]
    )


def test_centroid_distances_match_known_values(spark):
    distances = [
        row[-1]
        for row in collect_tuples(
            ratios.compute_centroid_distances(create_firms_df(spark))
        )
    ]
    assert distances == approx(
        [0.964083, 0.441946, 0.020396, 0.533400, 1.029377, 0.0], 1e-6
    )


def test_kmeans_restarts_find_best_of_two_close_local_optima(spark):
    centroids = [
        row[-1]
        for row in collect_tuples(ratios.cluster_by_health(create_firms_df(spark)))
    ]
    assert centroids == approx(
        [np.mean(FIVE_FIRMS[:3], axis=0).tolist()] * 3 + [[1.9, 1.6, 0.175]] * 2
    )


def test_risk_segmentation_job(spark, rough_dir, tmp_path):
    outputs = jobs.segment_by_risk(
        spark, FIRMS.location(rough_dir), str(tmp_path), curves=True, holdout=True
    )
    firms = to_sorted_pandas(outputs["firms"])
    stability = to_sorted_pandas(outputs["stability"])
    points = firms[list(ratios.RISK_RATIOS)].to_numpy()
    brute_force.assert_good_clustering(points, firms.cluster_no.to_numpy(), 3)
    assert firms.groupby("cluster_no").beta.mean().is_monotonic_increasing
    assert firms.equals(
        to_sorted_pandas(
            ratios.risk_segments(FIRMS.load(spark, rough_dir).repartition(5))
        )
    )

    assert stability.is_test.sum() == math.ceil(len(firms) / 10)
    train_mask = ~stability.is_test
    brute_force.assert_good_clustering(
        points[train_mask], stability.refit_cluster[train_mask].to_numpy(), 3
    )
    assert [outputs[name].count() for name in ("elbow", "silhouette", "confusion")] == [
        10,
        9,
        9,
    ]


def test_two_outliers_in_large_dataset_form_singleton_clusters(spark, large_dir):
    replicated_df = FIRMS.load(spark, large_dir).withColumn(
        "firm_id", expr("explode(sequence(firm_id, firm_id + 9))")
    )
    outliers = [
        (-1, None, 1e6, 1.0, 0.2, None, None),
        (-2, None, 1.0, 2000.0, 0.2, None, None),
    ]
    segmented_df = ratios.risk_segments(
        replicated_df.union(create_dataframe(spark, FIRMS.schema, outliers))
    )
    clusters = to_sorted_pandas(segmented_df).groupby("cluster_no")[
        list(ratios.RISK_RATIOS)
    ]
    assert sorted(clusters.size()) == [1, 1, 97_620]
    assert clusters.var(ddof=0).sum(axis=1) @ clusters.size() == approx(45_721.0, 1e-4)
    assert (
        np.diff(
            [
                model.inertia
                for model in fit_candidate_models(segmented_df, ratios.RISK_RATIOS)
            ]
        )
        < 0
    ).all()


def test_risk_curve_metrics_are_consistent_with_centroids(spark, small_dir):
    points = (
        to_sorted_pandas(FIRMS.load(spark, small_dir))[list(ratios.RISK_RATIOS)]
        .dropna()
        .to_numpy()
    )
    curve = collect_tuples(queries.stock_cluster_curves(spark, small_dir))
    assert [row[0] for row in curve] == list(range(1, 11)) and sum(
        row[-1] for row in curve
    ) == 1
    for k, centroids, inertia, silhouette, _ in curve[1:]:
        distances = brute_force.pairwise_distances(points, np.array(centroids))
        assert inertia == approx(float((distances.min(axis=1) ** 2).sum()))
        assert inertia <= 1.05 * brute_force.best_inertia(points, k, restarts=50)
        assert silhouette == approx(
            float(
                brute_force.silhouette_scores(points, distances.argmin(axis=1)).mean()
            ),
            0.003,
        )


def test_sector_silhouettes_match_brute_force(spark, rough_dir):
    sql = f"SELECT sector, {', '.join(ratios.RISK_RATIOS)} FROM firms WHERE isfinite({' + '.join(ratios.RISK_RATIOS)})"
    firms = run_sql(sql, rough_dir).to_pandas().dropna()
    firms["score"] = brute_force.silhouette_scores(
        firms.iloc[:, 1:].to_numpy(), firms.sector.to_numpy()
    )
    actual = to_sorted_pandas(queries.sector_silhouette(spark, rough_dir))
    assert actual.firm_count.tolist() == firms.groupby("sector").size().tolist()
    assert np.allclose(
        actual.silhouette, firms.groupby("sector").score.mean(), atol=0.005
    )
    assert np.allclose(actual.overall_silhouette, firms.score.mean(), atol=0.005)
