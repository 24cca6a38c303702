"""Tests for k-means, silhouette scores, classification metrics, neural networks and similarity search."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from quipuflow import staging
from quipuflow.functions.vectors import from_matrix
from quipuflow.operators import approximate_search, metrics, similarity, sums, training
from quipuflow.operators.approximate_search import InvertedFile
from quipuflow.operators.cluster_quality import (
    align_labels,
    fit_candidate_models,
    silhouette_curve,
)
from quipuflow.operators.networks import (
    ConvolutionalNetwork,
    Perceptron,
    as_layers,
    initial_weights,
)
from quipuflow.operators.silhouette import silhouette_scores
from quipuflow.operators.similarity import find_top_k_matches
from tests import brute_force
from tests.support import approx, create_dataframe, collect_tuples


def create_xy_df(spark, points):
    return create_dataframe(
        spark,
        "id bigint, x double, y double",
        [(i, *point) for i, point in enumerate(points)],
    )


def test_candidate_k_is_capped_at_distinct_point_count(spark):
    df = create_xy_df(spark, [(0.1, 0.7), (0.3, 0.7), (5.1, 0.3)] * 7)
    models = fit_candidate_models(df, ["x", "y"])
    assert [model.k for model in models] == [1, 2, 3]
    assert collect_tuples(silhouette_curve(df, models).select("k", "is_best")) == [
        (2, True)
    ]
    assert fit_candidate_models(df.limit(0), ["x", "y"]) == []


def make_grouped_points() -> tuple[np.ndarray, np.ndarray]:
    """Return points and labels for clusters that overlap, have extreme outliers, are mostly duplicates or are tiny."""
    rng = np.random.default_rng(6)
    clusters = [
        rng.normal(size=(900, 2)),
        rng.standard_cauchy(size=(900, 2)) + 2,
        np.vstack([np.full((700, 2), 0.5), rng.normal(size=(100, 2)), [[5e3, 0]]]),
        rng.normal(size=(400, 2)) / 50 + rng.choice([-4, 4], size=(400, 1)),
        rng.normal(size=(3, 2)),
        np.zeros((1, 2)),
    ]
    return np.vstack(clusters), np.repeat(
        np.arange(len(clusters)), list(map(len, clusters))
    )


def assert_silhouettes(
    spark, points: np.ndarray, labels: np.ndarray, tolerance: float, **options
) -> None:
    df = create_dataframe(
        spark, "label int, x double, y double", zip(labels.tolist(), *points.T.tolist())
    )
    scores = brute_force.silhouette_scores(points, labels)
    expected = [
        (label, (labels == label).sum(), float(scores[labels == label].mean()))
        for label in np.unique(labels)
    ]
    actual = collect_tuples(silhouette_scores(df, "label", ["x", "y"], **options))
    assert actual == approx(expected, tolerance)
    assert abs(
        sum(size * mean for _, size, mean in actual) / len(labels) - scores.mean()
    ) <= min(tolerance, 0.01)


@pytest.mark.parametrize(
    "options, every, tolerance", [({}, 1, 0.005), ({"group_error": 0.0}, 12, 1e-9)]
)
def test_silhouettes_match_brute_force(spark, scale, options, every, tolerance):
    assert_silhouettes(
        spark,
        *(values[::-every] for values in make_grouped_points()),
        tolerance,
        **options,
    )


@pytest.mark.parametrize("at_the_median", [180, 181])
def test_silhouettes_with_duplicate_points_far_from_cluster_median(
    spark, at_the_median
):
    labeled_points = (
        [(0, 0.5)] * at_the_median
        + [(0, 1.4)] * 40
        + [(0, 1.6)] * 80
        + [(1, 1.4)] * 20
        + [(2, 1.6)] * 20
    )
    labels, betas = map(np.array, zip(*labeled_points))
    assert_silhouettes(spark, np.c_[betas, np.ones(len(betas))], labels, 0.02)


def test_silhouettes_with_many_small_clusters(spark):
    rng = np.random.default_rng(7)
    labels = rng.integers(400, size=1500)
    assert_silhouettes(
        spark,
        rng.normal(size=(400, 2))[labels] * 30 + rng.normal(size=(1500, 2)),
        labels,
        0.02,
    )


def test_label_alignment_is_one_to_one_where_greedy_matching_fails(spark):
    df = create_dataframe(
        spark,
        "original int, refit int",
        [(0, 0)] * 5 + [(1, 0)] * 4 + [(0, 1)] * 4 + [(2, 2)],
    )
    assert align_labels(df, "original", "refit", 3) == ([1, 0, 2], approx(5 / 14))


def test_classification_report_for_known_confusion_matrix(spark):
    matrix = [[76, 1, 0], [2, 73, 2], [0, 6, 71]]
    pairs = [
        (y_true, y_pred)
        for y_true in range(3)
        for y_pred in range(3)
        for _ in range(matrix[y_true][y_pred])
    ]
    report = metrics.classification_report(
        create_dataframe(spark, "truth int, guess int", pairs),
        "truth",
        "guess",
        range(3),
    )
    assert collect_tuples(report) == approx(
        [
            ("0", 77, matrix[0], 0.9744, 0.9870, 0.9806, 0.9524),
            ("1", 77, matrix[1], 0.9125, 0.9481, 0.9299, 0.9524),
            ("2", 77, matrix[2], 0.9726, 0.9221, 0.9467, 0.9524),
            ("macro", 231, [78, 80, 73], 0.9532, 0.9524, 0.9524, 0.9524),
            ("weighted", 231, [78, 80, 73], 0.9532, 0.9524, 0.9524, 0.9524),
        ],
        5e-5,
    )


@pytest.mark.parametrize(
    "network", [Perceptron(5, 8, 3), ConvolutionalNetwork(10, 32, 3, 10)]
)
def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    weights = initial_weights(network, 0)
    weights += rng.normal(size=len(weights)) / 10
    inputs = rng.normal(size=(6, network.inputs))
    label_indices = (np.arange(6), rng.integers(2, size=6))

    def compute_loss(perturbed_weights: np.ndarray) -> float:
        return -np.log(
            network.run(as_layers(network, perturbed_weights), inputs)[0][label_indices]
        ).sum()

    error, backward = network.run(as_layers(network, weights), inputs)
    error[label_indices] -= 1
    numerical_grads = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in np.eye(len(weights)) * 1e-6
    ]
    assert np.allclose(
        np.concatenate(backward(error)[1:], axis=None), numerical_grads, atol=1e-6
    )


def test_sharded_training_learns_nonlinear_boundary(spark, monkeypatch):
    monkeypatch.setattr(training, "MAX_TASKS", 4)
    monkeypatch.setattr(sums, "MAX_COLLECTED_NUMBERS", 4)
    points = np.random.default_rng(8).normal(size=(4000, 2))
    points[0] = 1e300
    df = create_xy_df(spark, points.tolist()).selectExpr(
        "id", "array(x, y) AS inputs", "int(x * y > 0) AS label"
    )
    config = training.TrainingConfig(
        100, 50, learning_rate=0.01, steps_per_job=150, shard_rows=300, input_bound=1e6
    )
    model = training.train(df.where("id < 3000"), "id", Perceptron(2, 8, 2), config)
    is_correct = (model.probabilities(col("inputs"))[1] > 0.5) == (col("label") == 1)
    assert df.where("id >= 3000").where(is_correct).count() > 950
    assert len(model.epochs) == 100 and model.epochs[-1][0] < model.epochs[0][0] / 3


def test_trained_weights_are_independent_of_parallelism(spark, monkeypatch):
    examples = spark.range(3000).selectExpr(
        "id", "array(sin(id), cos(3 * id)) AS inputs", "int(sin(id) > 0) AS label"
    )
    config = training.TrainingConfig(
        max_epochs=2, batch_size=32, learning_rate=0.01, shard_rows=1000
    )

    def train_weights(num_cores: int) -> list[float]:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        return training.train(
            examples.repartition(num_cores), "id", Perceptron(2, 8, 2), config
        ).weights.tolist()

    assert train_weights(1) == train_weights(4)


def test_category_indices_match_one_hot_encoding():
    sparse = Perceptron(1, 4, 3, indicators=5)
    dense = Perceptron(6, 4, 3)
    layers = as_layers(dense, initial_weights(dense, 0))
    error = np.array([[1.0, -1.0, 0.0]] * 2)
    probabilities, backward = sparse.run(layers, np.array([[0.5, 0, 3], [-2.0, -1, 4]]))
    expected, dense_backward = dense.run(
        layers, np.array([[0.5, 1, 0, 0, 1, 0], [-2.0, 0, 0, 0, 0, 1]])
    )
    assert np.allclose(probabilities, expected) and np.allclose(
        backward(error)[1], dense_backward(error)[1]
    )


def test_top_k_matches_are_exact_with_skewed_scope_ties_and_zero_vectors(spark, scale):
    rng = np.random.default_rng(9)

    def make_scoped_vectors(count: int, unmatched_scope: int) -> list[tuple]:
        scopes = rng.choice([-1] * 8 + [0, 1, 2, unmatched_scope], count)
        return list(
            zip(
                range(count), scopes.tolist(), rng.integers(3, size=(count, 3)).tolist()
            )
        )

    items = make_scoped_vectors(300, unmatched_scope=8)
    queries = make_scoped_vectors(150, unmatched_scope=9)
    matches_df = find_top_k_matches(
        create_dataframe(
            spark,
            "query bigint, shelf int, embedding array<double>",
            queries + [(999, 0, None)],
        ),
        create_dataframe(
            spark,
            "item bigint, shelf int, embedding array<double>",
            items + [(999, None, [1, 1, 1])],
        ),
        "query",
        ["item"],
        4,
        col("shelf"),
    )
    expected = [
        (query, rank, *hit)
        for query, scope, vector in queries
        for rank, hit in enumerate(
            brute_force.top_k_matches(
                vector, {i: v for i, s, v in items if s == scope}, 4
            ),
            1,
        )
    ]
    assert collect_tuples(matches_df, "query", "hit_rank") == approx(expected)


def test_approximate_search_maintains_recall_on_random_vectors(spark):
    rng = np.random.default_rng(10)
    items = rng.normal(size=(1500, 12))
    queries = np.vstack([rng.normal(size=(299, 12)), np.zeros(12)])
    ivf_index = InvertedFile.build(
        create_dataframe(
            spark, "item bigint, embedding array<double>", enumerate(items.tolist())
        ),
        ["item"],
    )
    matches_df = ivf_index.search(
        create_dataframe(
            spark, "query bigint, embedding array<double>", enumerate(queries.tolist())
        ),
        "query",
        4,
    )
    hits = collect_tuples(matches_df, "query", "hit_rank")
    assert [hit[:2] for hit in hits] == [
        (query, rank) for query in range(300) for rank in (1, 2, 3, 4)
    ]
    assert len({(query, item) for query, _, item, _ in hits}) == len(hits)
    exact = (
        queries
        @ items.T
        / np.maximum(
            np.outer(*(np.linalg.norm(matrix, axis=1) for matrix in (queries, items))),
            1e-9,
        )
    )
    assert [score for *_, score in hits] == approx(
        [float(exact[query, item]) for query, _, item, _ in hits]
    )
    assert (
        np.mean(
            [score >= np.sort(exact[query])[-4] - 1e-9 for query, *_, score in hits]
        )
        > 0.88
    )


def test_search_peak_memory_is_below_input_block_size(spark, monkeypatch):
    peak_bytes = []

    def compare_in_single_block(probes, targets, compare, schema):
        tables = probes.toArrow(), targets.toArrow()
        tracemalloc.start()
        matches = compare(*tables)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        return spark.createDataFrame(matches, schema)

    for module in (similarity, approximate_search):
        monkeypatch.setattr(module, "compare_in_blocks", compare_in_single_block)
    vectors = np.random.default_rng(17).normal(size=(3000, 1024))
    items = staging.stage(
        spark.createDataFrame(
            pa.table({"item": np.arange(3000), "embedding": from_matrix(vectors)})
        )
    )
    queries = items.withColumnRenamed("item", "query")
    exact_df = find_top_k_matches(queries, items, "query", ["item"], 4)
    for matches_df in (
        exact_df,
        InvertedFile.build(items, ["item"]).search(queries, "query", 4),
    ):
        assert (
            matches_df.count() == 12_000
            and matches_df.where("hit_rank = 1 AND query = item").count() == 3000
        )
    assert max(peak_bytes) < 2 * vectors.nbytes


def test_search_results_are_independent_of_batch_and_shard_sizes(spark, monkeypatch):
    vectors = np.random.default_rng(18).integers(3, size=(500, 5)).tolist()
    items = create_dataframe(
        spark, "item bigint, embedding array<double>", enumerate(vectors[:400])
    )
    queries = create_dataframe(
        spark, "query bigint, embedding array<double>", enumerate(vectors[400:])
    )
    ivf_index = InvertedFile.build(items, ["item"])

    def collect_hits() -> list[list[tuple]]:
        result_dfs = find_top_k_matches(
            queries, items, "query", ["item"], 4
        ), ivf_index.search(queries, "query", 4)
        return [collect_tuples(df, "query", "hit_rank") for df in result_dfs]

    baseline = collect_hits()
    monkeypatch.setattr(similarity, "_QUERY_NUMBERS_AT_ONCE", 35)
    monkeypatch.setattr(similarity, "_ITEM_NUMBERS_AT_ONCE", 15)
    monkeypatch.setattr(approximate_search, "_SCORES_AT_ONCE", 15)
    monkeypatch.setattr(approximate_search, "SHELF_ITEMS", 60)
    monkeypatch.setattr(staging, "BROADCAST_ROWS", 70)
    assert collect_hits() == baseline


def test_sparse_queries_match_brute_force_on_large_item_set(spark):
    rng = np.random.default_rng(16)
    items = rng.poisson(0.5, (3600, 64))
    queries = np.vstack([rng.poisson(0.03, (9, 64)), np.zeros(64)])
    matches_df = find_top_k_matches(
        create_dataframe(
            spark, "query bigint, embedding array<double>", enumerate(queries.tolist())
        ),
        create_dataframe(
            spark, "item bigint, embedding array<double>", enumerate(items.tolist())
        ),
        "query",
        ["item"],
        3,
    )
    expected = [
        hit
        for vector in queries
        for hit in brute_force.top_k_matches(vector, dict(enumerate(items)), 3)
    ]
    assert [
        row[2:] for row in collect_tuples(matches_df, "query", "hit_rank")
    ] == approx(expected)
