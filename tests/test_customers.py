import csv
import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from quipuflow import staging
from quipuflow.plain_sql import build_standalone_sql
from quipuflow.plans.customers import classifier, commercial, jobs, queries
from quipuflow.sources.tables import CUSTOMER_PURCHASES, CUSTOMER_REVENUE
from tests.support import (
    approx,
    create_dataframe,
    to_sorted_pandas,
    run_sql,
    collect_tuples,
    write_rows,
)


def run_reference_sql(query_name: str, data_dir: str):
    return (
        run_sql(build_standalone_sql(query_name), data_dir)
        .to_pandas()
        .sort_values("row_id", ignore_index=True)
    )


@pytest.fixture(scope="module")
def value_job(spark, rough_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("value"))
    return jobs.segment_by_value(
        spark,
        CUSTOMER_REVENUE.location(rough_dir),
        output_dir,
        curves=True,
        holdout=True,
    )


@pytest.fixture(scope="module")
def classifier_job(spark, rough_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("classifier"))
    return jobs.train_segment_classifier(
        spark, CUSTOMER_PURCHASES.location(rough_dir), output_dir
    )


def test_holdout_is_stratified_and_cluster_labels_are_aligned(value_job):
    stability = to_sorted_pandas(value_job["stability"])
    holdout = stability[stability.is_test]
    assert len(holdout) == math.ceil(len(stability) / 5)
    assert (
        holdout.cluster_no.value_counts() - stability.cluster_no.value_counts() / 5
    ).abs().max() <= 1
    assert np.allclose(
        stability.label_mse,
        ((holdout.cluster_no - holdout.aligned_cluster) ** 2).mean(),
    )
    confusion_matrix = (
        to_sorted_pandas(value_job["confusion"], "cluster_no", "aligned_cluster")
        .row_count.to_numpy()
        .reshape(3, 3)
    )
    assert confusion_matrix.sum() == len(
        holdout
    ) and confusion_matrix.trace() > 0.95 * len(holdout)


def test_scoring_handles_all_null_columns(spark):
    purchases_df = create_dataframe(
        spark,
        CUSTOMER_PURCHASES.schema,
        [(1, None, None, None, "0", "-5", "nunca"), (2, *[None] * 6)],
    )
    scored_df = commercial.segment_customers(purchases_df).select(
        "row_id", "recency_days", "average_ticket", "score", "segment"
    )
    assert collect_tuples(scored_df) == [
        (1, None, None, 0.0, "BAJO"),
        (2, None, None, 0.0, "BAJO"),
    ]


def test_feature_encoding_is_fit_on_training_rows_only(spark, rough_dir):
    encoded = to_sorted_pandas(queries.classifier_feature_encoding(spark, rough_dir))
    cleaned = run_reference_sql("purchases_cleaning", rough_dir)
    scores = run_reference_sql("commercial_scores", rough_dir)
    train_mask = ~encoded.is_test
    numeric_features = {
        "z_count": cleaned.purchase_count,
        "z_amount": cleaned.total_amount.where(cleaned.total_amount >= 0),
        "z_recency": scores.recency_days,
        "z_ticket": scores.average_ticket,
    }
    for name, values in numeric_features.items():
        imputed = values.fillna(values[train_mask].median())
        assert np.allclose(
            encoded[name],
            (imputed - imputed[train_mask].mean()) / imputed[train_mask].std(ddof=0),
        )
    for name, values in {
        "type_flags": cleaned.customer_type,
        "zone_flags": cleaned.zone_name,
    }.items():
        assert np.array_equal(
            np.stack(encoded[name]),
            values.to_numpy()[:, None] == sorted(set(values[train_mask])),
        )


def test_classifier_is_accurate_on_held_out_rows(classifier_job):
    predictions = to_sorted_pandas(classifier_job["predictions"])
    probabilities = predictions[["prob_bajo", "prob_medio", "prob_alto"]].to_numpy()
    holdout = predictions[predictions.is_test]
    assert np.allclose(probabilities.sum(axis=1), 1)
    assert predictions.predicted_segment.tolist() == [
        commercial.SEGMENTS[class_index] for class_index in probabilities.argmax(axis=1)
    ]
    assert len(holdout) == math.ceil(len(predictions) / 4)
    assert (
        holdout.segment.value_counts() - predictions.segment.value_counts() / 4
    ).abs().max() < 1

    accuracy = (holdout.segment == holdout.predicted_segment).mean()
    assert accuracy >= 0.95
    assert np.allclose(to_sorted_pandas(classifier_job["report"]).accuracy, accuracy)
    assert classifier_job["summary"].first().value.splitlines()[:4] == [
        f"Rows used: {len(predictions)}",
        "Input variables: purchase_count, total_amount, recency_days, average_ticket, customer_type, zone_name",
        "Labels: BAJO, MEDIO, ALTO",
        f"Test accuracy: {accuracy:.4f}",
    ]
    loss = to_sorted_pandas(classifier_job["loss"]).loss
    assert len(loss) <= 2000 and loss.iloc[-1] < loss[0] / 5


def test_classifier_is_robust_to_outliers(spark, rough_dir):
    # Simulate data entry errors, repeating each so that some fall in the training split.
    outliers = [
        (-i, "c", "Pyme", "Sur", "1e9", "1e18", "9999-12-31" if i % 2 else "0001-01-01")
        for i in range(8)
    ]
    purchases_df = CUSTOMER_PURCHASES.load(spark, rough_dir).union(
        create_dataframe(spark, CUSTOMER_PURCHASES.schema, outliers)
    )
    predictions_df, _ = classifier.classify_customers(
        commercial.segment_customers(purchases_df)
    )
    assert classifier.evaluate_holdout(predictions_df).first().accuracy >= 0.95


def test_approximate_tertiles_are_within_rank_error_bound(spark, rough_dir):
    segments = to_sorted_pandas(queries.commercial_segments_approx(spark, rough_dir))
    assert abs((segments.score <= segments.low_edge).mean() - 1 / 3) < 0.002
    assert abs((segments.score <= segments.high_edge).mean() - 2 / 3) < 0.002
    assert (
        segments.sort_values("score")
        .segment.map(commercial.SEGMENTS.index)
        .is_monotonic_increasing
    )


def test_classifier_handles_cardinality_above_broadcast_threshold(
    spark, rough_dir, classifier_job, monkeypatch
):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", 2)
    predictions_df, _ = classifier.classify_customers(
        commercial.segment_customers(CUSTOMER_PURCHASES.load(spark, rough_dir))
    )
    assert np.allclose(
        to_sorted_pandas(predictions_df).prob_alto,
        to_sorted_pandas(classifier_job["predictions"]).prob_alto,
        atol=1e-6,
    )


def test_classifier_csv_export_metrics_match_predictions(
    spark, rough_dir, classifier_job
):
    predictions, (run,) = (
        to_sorted_pandas(classifier_job["predictions"]),
        queries.classifier_result_delivery(spark, rough_dir).collect(),
    )
    confusion_counts = predictions[predictions.is_test].value_counts(
        ["segment", "predicted_segment"]
    )
    labels = commercial.SEGMENTS
    assert (run.rows_used, run.test_rows) == (len(predictions), confusion_counts.sum())
    assert run.segment_counts == predictions.segment.value_counts()[labels].tolist()
    assert run.confusion == [
        [confusion_counts.get((actual, predicted), 0) for predicted in labels]
        for actual in labels
    ]
    assert run.accuracy == approx(float(np.trace(run.confusion) / run.test_rows))
    assert run.summary_text == classifier_job["summary"].first().value


def read_csv_records(csv_dir: Path) -> list[list[dict]]:
    def read_file(path: Path) -> list[dict]:
        with path.open(encoding="utf-8", newline="") as csv_file:
            return list(csv.DictReader(csv_file))

    return [read_file(path) for path in sorted(csv_dir.glob("*.csv"))]


def test_ranked_export_is_sorted_and_overwritten_on_rerun(spark, tmp_path):
    def run_export(*counts_and_amounts: tuple) -> dict[str, list[tuple]]:
        rows = [
            (row_id, "c", None, None, count, amount, None)
            for row_id, (count, amount) in enumerate(counts_and_amounts)
        ]
        jobs.export_ranked_customers(
            spark, write_rows(tmp_path, CUSTOMER_PURCHASES, rows), str(tmp_path)
        )
        rows_by_partition = {}
        for path in sorted((tmp_path / "ranked_customers").glob("*/*.parquet")):
            columns = pq.ParquetFile(path).read().to_pydict()
            rows_by_partition.setdefault(path.parent.name, []).extend(
                zip(columns["list_no"], columns["row_id"])
            )
        return rows_by_partition

    assert run_export(
        ("100", "5"), ("0", None), ("200", "7"), ("0", "-3"), ("100", "9"), ("200", "7")
    ) == {
        "segment=BAJO": [(1, 3), (2, 1)],
        "segment=MEDIO": [(3, 4), (4, 0)],
        "segment=ALTO": [(5, 2), (6, 5)],
    }
    assert run_export(("1", "1")) == {"segment=BAJO": [(1, 0)]}
