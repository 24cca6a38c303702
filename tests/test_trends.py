import numpy as np
import pytest

from quipuflow.plain_sql import build_standalone_sql
from quipuflow.plans.trends import jobs, patterns, queries
from quipuflow.sources.tables import ASSET_RETURNS, PRICE_WINDOWS
from tests.support import (
    assert_same_rows,
    create_dataframe,
    to_sorted_pandas,
    read_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def model_dir(spark, rough_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("trend"))
    jobs.train_trend_model(spark, PRICE_WINDOWS.location(rough_dir), output_dir)
    return output_dir


def test_network_classifies_unseen_linear_trends(spark):
    rng = np.random.default_rng(13)
    labels = rng.integers(2, size=1400)
    prices = np.where(
        labels[:, None], np.linspace(0, 10, 10), np.linspace(10, 0, 10)
    ) + rng.normal(size=(1400, 10))
    identical_windows = [
        (2000 + i, [1, 1, 3, 4, 5, 2, 3, 7, 8, 6], 1) for i in range(50)
    ]
    windows_df = create_dataframe(
        spark,
        PRICE_WINDOWS.schema,
        [*zip(range(1400), prices.tolist(), labels.tolist()), *identical_windows],
    )
    model = patterns.train_trend_network(windows_df.where("window_id < 1000"))
    holdout_scores = to_sorted_pandas(
        patterns.score_patterns(windows_df.where("window_id >= 1000"), model)
    )
    assert (holdout_scores.is_rising == holdout_scores.trend_label).all()
    assert holdout_scores.up_probability.tail(50).nunique() == 1


def test_training_job_scores_every_complete_pattern(spark, rough_dir, model_dir):
    rows = read_rows(rough_dir, PRICE_WINDOWS)
    windows = {
        row["window_id"]: np.array(row["prices"] or [], dtype=float) for row in rows
    }
    complete_windows = {
        window_id: prices
        for window_id, prices in windows.items()
        if len(prices) == 10 and np.isfinite(prices).all()
    }
    scores = to_sorted_pandas(spark.read.parquet(f"{model_dir}/scores"))
    assert scores.window_id.tolist() == sorted(complete_windows)
    labelled = scores.dropna()
    baseline_predictions = [
        complete_windows[window_id][5:].sum() > complete_windows[window_id][:5].sum()
        for window_id in labelled.window_id
    ]
    assert (labelled.is_rising == labelled.trend_label).mean() > (
        baseline_predictions == labelled.trend_label
    ).mean() - 0.01


def test_training_is_reproducible_and_reduces_loss(spark, rough_dir, model_dir):
    history_df = queries.trend_training_history(spark, rough_dir)
    assert_same_rows(history_df, spark.read.parquet(f"{model_dir}/epochs"))
    epochs = to_sorted_pandas(history_df)
    assert (
        epochs.epoch.tolist() == list(range(1, 11)) and epochs.loss[9] < epochs.loss[0]
    )


def test_saved_model_detects_strong_trends_in_price_histories(
    spark, rough_dir, model_dir, tmp_path
):
    outputs = jobs.score_asset_trends(
        spark, ASSET_RETURNS.location(rough_dir), model_dir, str(tmp_path)
    )
    trends = to_sorted_pandas(outputs["trends"], "firm_id", "end_date")
    windows = (
        run_sql(build_standalone_sql("price_sequence_windows"), rough_dir)
        .to_pandas()
        .sort_values(["firm_id", "end_date"])
    )
    centred = np.stack(windows.scaled_prices) - np.stack(windows.scaled_prices).mean(
        axis=1, keepdims=True
    )
    days = np.arange(10) - 4.5
    correlation = (
        centred
        @ days
        / np.maximum(np.linalg.norm(centred, axis=1) * np.linalg.norm(days), 1e-9)
    )
    assert trends.is_rising[correlation > 0.8].mean() > 0.99
    assert trends.is_rising[correlation < -0.8].mean() < 0.01
