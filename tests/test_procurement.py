import numpy as np

from quipuflow.plain_sql import build_standalone_sql
from quipuflow.plans.procurement import anomalies, features, jobs, queries
from quipuflow.sources.tables import TENDERS
from tests.support import approx, to_sorted_pandas, run_sql, collect_tuples, write_rows


def test_audit_sample_is_exact_and_independent_of_row_order(spark, rough_dir):
    sample = to_sorted_pandas(queries.tender_audit_sample(spark, rough_dir))
    award_counts = (
        to_sorted_pandas(TENDERS.load(spark, rough_dir)).groupby("supplier_code").size()
    )
    assert sample.groupby("supplier_code").size().equals(award_counts.clip(upper=4))
    assert (
        sample.supplier_awards.tolist() == award_counts[sample.supplier_code].tolist()
    )
    repartitioned_df = TENDERS.load(spark, rough_dir).repartition(7)
    assert sample.equals(
        to_sorted_pandas(features.sample_awards_for_audit(repartitioned_df))
    )
    assert not sample.equals(
        to_sorted_pandas(features.sample_awards_for_audit(repartitioned_df, seed=1))
    )


def test_estimated_k_distance_percentiles_approximate_exact_values(spark, rough_dir):
    exact = run_sql(build_standalone_sql("tender_k_distance"), rough_dir)[
        "k_distance"
    ].to_numpy()
    awards_df = features.build_award_features(TENDERS.load(spark, rough_dir))
    unsampled_percentiles = to_sorted_pandas(
        anomalies.estimate_k_distance_percentiles(awards_df)
    )
    assert np.allclose(
        unsampled_percentiles.estimate,
        np.percentile(exact, range(1, 100), method="inverted_cdf"),
    )
    for percentile, estimate, count in collect_tuples(
        anomalies.estimate_k_distance_percentiles(awards_df, probes=400)
    ):
        assert (count, float((exact <= estimate).mean())) == approx(
            (len(exact), percentile / 100), 0.07
        )


def test_identical_awards_below_min_cluster_size_are_anomalies(spark, tmp_path):
    rows = [(i, "PV-1", None, 1000.0, 1, 5, "grande", None) for i in range(4)]
    path = write_rows(tmp_path, TENDERS, rows)
    assert queries.tender_k_distance(spark, str(tmp_path)).isEmpty()
    assert [
        row[2:]
        for row in collect_tuples(queries.tender_radius_pairs(spark, str(tmp_path)))
    ] == [(0.0, True)] * 6
    outputs = jobs.find_anomalies(spark, path, str(tmp_path / "out"))
    assert (
        collect_tuples(outputs["clusters"]) == [(-1, 4, 0)]
        and outputs["anomalies"].count() == 4
    )
