"""Check that each query with a reference SQL statement returns the same rows as that statement."""

import pytest

from quipuflow.cli import QUERIES
from quipuflow.plain_sql import build_standalone_sql, list_sql_files
from tests.support import assert_same_rows, run_sql

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in list_sql_files()])
def test_query_matches_reference_sql(spark, rough_dir, name):
    result = QUERIES[name](spark, rough_dir)
    expected = run_sql(build_standalone_sql(name), rough_dir)
    assert expected.num_rows > 0
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "name", ["quote_schedule", "tender_radius_pairs", "embedding_top_k"]
)
def test_plan_avoids_cross_joins_and_row_at_a_time_udfs(spark, small_dir, capsys, name):
    QUERIES[name](spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    QUERIES["best_arm_per_run"](spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(kind,bandit)" in plan
    assert (
        "ReadSchema: struct<run_id:bigint,step:bigint,kind:string,choice:int,reward:double>"
        in plan
    )


def test_sample_limit_is_applied_before_shuffle(spark, small_dir, capsys):
    QUERIES["tender_audit_sample"](spark, small_dir).explain()
    assert "row_number(), 4, Partial" in capsys.readouterr().out


def test_deduplication_and_window_functions_share_one_shuffle(spark, small_dir, capsys):
    QUERIES["arm_streak_stop"](spark, small_dir).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
