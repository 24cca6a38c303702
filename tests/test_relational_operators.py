"""Tests for joins, quantiles, row numbering, holdout splits and window calculations."""

import math
from collections import Counter
from fractions import Fraction
from itertools import zip_longest
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from quipuflow import staging
from quipuflow.operators import (
    joins,
    order_statistics,
    quantiles,
    splits,
    statistics,
    timeline,
)
from quipuflow.operators.ordering import with_row_number
from quipuflow.operators.preparation import fit_scales, modes, standardize
from tests.support import approx, create_dataframe, collect_tuples


def test_only_small_summaries_are_materialized_locally(spark, monkeypatch):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(staging, "BROADCAST_BYTES", 1000)
    assert staging.materialize_summary(spark.range(10)).isLocal()
    for large_df in (spark.range(11), spark.range(2).selectExpr("repeat('x', 600)")):
        materialized_df = staging.materialize_summary(large_df)
        assert (
            not materialized_df.isLocal()
            and materialized_df.count() == large_df.count()
        )


def test_staging_path_uses_session_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in staging.new_staging_path(
        spark, "probe"
    )


def test_staging_on_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_staging_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_keeps_all_matches_for_skewed_and_null_keys(spark, scale, how):
    rows = list(enumerate([1] * 150 + [None] * 60 + [2, 3]))
    lookup = [(1, "a"), (1, "b"), (None, "c"), (2, "d"), (4, "e")]
    joined_df = joins.lookup_join(
        create_dataframe(spark, "no int, key bigint", rows),
        staging.materialize_summary(
            create_dataframe(spark, "key int, tag string", lookup)
        ),
        ["key"],
        how,
    )
    expected = [
        (row_no, key, tag)
        for row_no, key in rows
        for lookup_key, tag in lookup
        if key == lookup_key
    ]
    assert collect_tuples(joined_df, "no", "tag") == expected + [(211, 3, None)] * (
        how == "left"
    )


@pytest.mark.parametrize("heavy_side", [0, 1])
def test_salted_join_spreads_duplicate_rows_of_skewed_key_across_partitions(
    spark, monkeypatch, heavy_side
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1_000)
    skewed_df = spark.range(0, 16_000, 1, 16).selectExpr("1 AS key")
    small_df = create_dataframe(spark, "key int, tag int", [(1, 1), (2, 2)])
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with staging.settings(spark, shuffle_join_conf):
        joined_df = joins.salted_join(
            *([skewed_df, small_df] if heavy_side == 0 else [small_df, skewed_df]),
            ["key"],
            "left",
        )
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 16_000 + heavy_side and max(partition_sizes) < 6_000


def test_salted_join_emits_each_pair_once_when_both_sides_are_skewed(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    left_df = create_dataframe(
        spark, "key int, a int", [(1, i) for i in range(9)] + [(2, 9)]
    )
    joined_df = joins.salted_join(
        left_df,
        create_dataframe(spark, "key int, b int", [(1, i) for i in range(30)]),
        ["key"],
        "left",
    )
    assert collect_tuples(joined_df, "a", "b") == [
        (1, a, b) for a in range(9) for b in range(30)
    ] + [(2, 9, None)]


def test_collect_if_small_checks_size_before_collecting_wide_rows(spark, monkeypatch):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(staging, "BROADCAST_BYTES", 10_000)
    collected_tables = []
    original_to_arrow = type(spark.range(0)).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(spark.range(0)), "toArrow", spy_to_arrow)
    assert (
        staging.collect_if_small(spark.range(50).selectExpr("repeat('x', 5000)"))
        is None
    )
    assert sum(table.nbytes for table in collected_tables) < 10_000
    assert staging.collect_if_small(
        spark.range(2).selectExpr("repeat('x', 4000 * id)")
    )[0].to_pylist() == ["", "x" * 4000]


def test_only_small_inputs_are_repartitioned(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    single_file_df = staging.stage(spark.range(1_000).coalesce(1))
    assert staging.ensure_min_partitions(single_file_df).rdd.getNumPartitions() == 4
    monkeypatch.setattr(staging, "SMALL_INPUT_BYTES", 1_000)
    assert staging.ensure_min_partitions(single_file_df) is single_file_df


def test_quantiles_are_exact_for_edge_case_distributions(spark, scale, monkeypatch):
    monkeypatch.setattr(order_statistics, "BUCKET_PARTS", 16)
    rng = Random(3)
    groups = {
        "crowded": [1e9 + rng.random() for _ in range(900)],
        "one": [-2.5],
        "signs": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(201)
        ],
        "ties": [7.0] * 300 + [7.000001, 6.999999, 0.0, -0.0],
        None: [1.0, 2.0],
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, math.nan]
    ]
    quantiles_df = quantiles.quantiles(
        create_dataframe(spark, "name string, value double", rows),
        ["name"],
        quantiles.QUARTILES,
    )
    expected = [
        (name, len(values), *np.quantile(values, [0.25, 0.5, 0.75]).tolist())
        for name, values in groups.items()
    ]
    assert collect_tuples(quantiles_df) == approx(expected, 1e-15)

    wide_df = create_dataframe(
        spark,
        ", ".join(f"{name} double" for name in groups),
        zip_longest(*groups.values()),
    )
    quantiles_by_column = quantiles.column_quantiles(
        wide_df, wide_df.columns, quantiles.QUARTILES
    )
    assert list(quantiles_by_column.values()) == approx(
        [list(row[2:]) for row in expected], 1e-15
    )


@pytest.mark.parametrize(
    "scores, sizes",
    [([1, 2, 2, 2, 3, 4], (4, 0, 2)), (range(1, 8), (3, 2, 2)), ([5], (1, 0, 0))],
)
def test_equal_values_share_a_tertile(spark, scores, sizes):
    df = create_dataframe(spark, "score double", [(score,) for score in scores])
    edges = quantiles.column_quantiles(df, ["score"], quantiles.TERTILES)["score"]
    label_counts = Counter(
        label
        for label, in df.select(
            quantiles.label_by_edges(col("score"), edges, "abc")
        ).collect()
    )
    assert (label_counts["a"], label_counts["b"], label_counts["c"]) == sizes


def test_statistics_include_columns_without_valid_values(spark):
    df = create_dataframe(
        spark, "a double, b double", [(3.0, None), (math.inf, math.nan)]
    )
    assert collect_tuples(statistics.describe(df, ["a", "b"])) == [
        ("a", 1, 3.0, None, *[3.0] * 5),
        ("b", 0, *[None] * 7),
    ]
    assert collect_tuples(
        statistics.compute_approx_percentiles(df, ["a", "b"], [50])
    ) == [("a", 50, 1, 3.0), ("b", 50, 0, None)]


def test_approximate_percentiles_stay_within_rank_error_bound(spark):
    df = spark.range(0, 50_000, 1, 8).selectExpr("double(id * 7919 % 50000) AS x")
    for _, percentile, count, estimate in statistics.compute_approx_percentiles(
        df, ["x"], [25, 50, 75]
    ).collect():
        assert count == 50_000 and abs(estimate - percentile * 500) <= 0.001 * count


def test_group_summary_propagates_nulls_when_skip_missing_is_false(spark):
    df = create_dataframe(
        spark,
        "name string, x double",
        [("a", 1.0), ("a", 4.0), ("b", 2.0), ("b", None), (None, 5.0)],
    )
    expected = [("a", 2, 2, 2.5, 2.5), ("b", 2, 1, None, None), (None, 1, 1, 5.0, 5.0)]
    assert (
        collect_tuples(
            statistics.summarize_groups(df, ["name"], "x", skip_missing=False)
        )
        == expected
    )


def test_frequency_polygon_bins_are_right_closed(spark):
    polygon_df = statistics.compute_frequency_polygon(
        create_dataframe(spark, "x double", [(1.235,), (1.2451,), (None,)]), "x", 100
    )
    assert [(bin_no, count) for bin_no, _, count in collect_tuples(polygon_df)] == [
        (122, 0),
        (123, 1),
        (124, 0),
        (125, 1),
        (126, 0),
    ]


def test_constant_columns_standardize_to_exactly_zero(spark):
    df = create_dataframe(
        spark,
        "x double, flat double, empty double",
        [(x, 0.1, None) for x in (1, 3) * 7],
    )
    assert set(
        collect_tuples(
            standardize(df, {"a": "x", "b": "flat", "c": "empty"}).select("b", "c")
        )
    ) == {(0.0, 0.0)}
    assert fit_scales(df, ["x"])["x"].std == approx(1.0)


def test_mode_breaks_ties_by_lowest_code_point(spark):
    df = create_dataframe(
        spark,
        "a string, b string",
        [(value, None) for value in ["é", "é", "z", "z", "A", None, None, None]],
    )
    assert modes(df, ["a", "b"]) == {"a": "z", "b": None}


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(0, 200_000, 1, 5).selectExpr(
        "id", "sha2(string(id), 256) AS padding"
    )
    numbered_df = with_row_number(df, [desc("id")], "no")
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert numbered_df.where("no = 200000 - id").count() == 200_000


@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=6), st.fractions(0, 1))
def test_quotas_sum_to_target_and_stay_proportional(sizes, fraction):
    quotas = splits.allocate_proportional_quotas(sizes, fraction)
    assert sum(quotas) == math.ceil(sum(sizes) * fraction)
    assert all(
        abs(quota - Fraction(sum(quotas) * size, sum(sizes))) < 1
        for quota, size in zip(quotas, sizes)
    )


def test_stratified_holdout_is_exact_uniform_and_independent_of_row_order(spark):
    rows = [
        (2**40 + i, "rare" if i == 0 else None if i % 10 == 0 else "common")
        for i in range(923)
    ]
    forward_split, reversed_split = (
        collect_tuples(
            splits.with_holdout_flag(
                create_dataframe(spark, "id bigint, kind string", input_rows),
                "id",
                Fraction(1, 4),
                "kind",
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_split == reversed_split
    assert Counter(kind for _, kind, is_test in forward_split if is_test) == {
        "common": 208,
        None: 23,
    }
    assert abs(
        sum(is_test for *_, is_test in forward_split[:461]) - 231 / 2
    ) < math.sqrt(923)


@pytest.mark.parametrize("copies_of_one_row", [0, 300])
def test_window_calculations_match_python_reference(spark, scale, copies_of_one_row):
    rng = Random(5)
    steps = {
        1: sorted(rng.sample(range(-300, 900), 400)),
        2: [7],
        3: [-(2**62), *(3**power for power in range(39))],
    }
    series = {
        key: [(step, rng.choice([None] * 9 + [step % 13])) for step in key_steps]
        for key, key_steps in steps.items()
    }
    rows = [(key, *entry) for key, entries in series.items() for entry in entries]
    input_df = create_dataframe(
        spark,
        "key int, step bigint, x int",
        rows + rows[:50] + rows[99:100] * copies_of_one_row,
    )
    step_timeline = timeline.Timeline.of(input_df, "key", col("step"))
    assert step_timeline.long_series == ((1, 3) if scale == "beyond_broadcast" else ())
    x, step = col("x"), col("step")
    scans = {
        "before": timeline.sum_before(x),
        "length": timeline.series_total(lit(1)),
        "least": timeline.min_before(x),
        "latest": timeline.last_non_null_before(x),
        "next": timeline.next_value(step),
        "recent": timeline.values_before(step, 9),
    }
    expected = []
    for key, entries in series.items():
        for index, current_step in enumerate(steps[key]):
            prior_values = [value for _, value in entries[:index] if value is not None]
            next_step = (steps[key] + [None])[index + 1]
            recent_steps = steps[key][:index][-9:]
            min_and_last = min(prior_values, default=None), ([None] + prior_values)[-1]
            expected.append(
                (
                    key,
                    current_step,
                    sum(prior_values),
                    len(entries),
                    *min_and_last,
                    next_step,
                    recent_steps,
                )
            )
    assert (
        collect_tuples(
            step_timeline.scan(**scans).rows.select("key", "step", *scans),
            "key",
            "step",
        )
        == expected
    )
