from datetime import datetime

import pytest

from quipuflow.cli import QUERIES
from quipuflow.plain_sql import build_standalone_sql
from quipuflow.plans.decisions import bandits, jobs, trading
from quipuflow.sources.tables import DECISION_LOG
from tests.support import (
    approx,
    assert_same_rows,
    create_dataframe,
    run_sql,
    collect_tuples,
    write_rows,
)

FIXED_TIMESTAMP = datetime(2026, 1, 1)
TICKS = [
    (1, step * 10, "trade", choice, None, price, None, FIXED_TIMESTAMP)
    for step, (choice, price) in enumerate(
        [(2, 100), (2, 102), (0, None), (0, 101), (1, 103), (2, 104)]
    )
]


def test_bandit_run_matches_hand_computed_results(spark):
    pulls = [(1, 1.0), (4, 2.0), (9, 5.0), (1, 3.0), (4, 0.0), (2, None), (2, 0.5)]
    rows = [
        (1, step, "bandit", *pull, None, None, FIXED_TIMESTAMP)
        for step, pull in enumerate(pulls)
    ]
    log_df = create_dataframe(spark, DECISION_LOG.schema, rows)
    history = collect_tuples(
        bandits.history(log_df).select(
            "round_no", "prior_mean", bandits.get_best_arm().alias("leader")
        )
    )
    assert history == [(1, None, 1), (2, 1.0, 4), (3, 1.5, 1), (4, 2.0, 1), (5, 1.5, 1)]
    stopping_points_df = bandits.find_stopping_points(
        log_df, [bandits.StopRule("trails", length=2), bandits.LEADS]
    )
    assert collect_tuples(stopping_points_df, "rule_name") == [
        (1, "leads", None, None, 1, 0),
        (1, "trails", 6, 5, 2, 2),
    ]


def test_trading_run_matches_hand_computed_results(spark):
    log_df = create_dataframe(spark, DECISION_LOG.schema, TICKS)
    ledger_df = trading.build_ledger(log_df)
    assert collect_tuples(ledger_df.select("step", "step_reward")) == [
        (0, 1.95),
        (10, -1.0),
        (30, -0.05),
        (40, 0.0),
    ]
    posteriors_df = trading.compute_signal_posteriors(ledger_df).select(
        "choice", "post_alpha", "post_beta"
    )
    assert collect_tuples(posteriors_df) == [(0, 1, 2), (1, 1, 2), (2, 2, 2)]
    assert collect_tuples(trading.compute_settlements(log_df)) == [
        (1, 4, 2, 0.1, 100.9, 203.0, 0)
    ]


def test_opening_cash_and_fee_are_configurable(spark, tmp_path):
    outputs = jobs.book_trades(
        spark,
        write_rows(tmp_path, DECISION_LOG, TICKS),
        str(tmp_path / "out"),
        10.0,
        2.0,
    )
    assert collect_tuples(outputs["final_wealth"]) == [(1, 7.0)]
    assert collect_tuples(outputs["wealth_spread"]) == approx([(1, 7.0, 0.0, 7.0, 7.0)])


@pytest.mark.parametrize("scale", ["beyond_broadcast"], indirect=True)
@pytest.mark.parametrize(
    "name",
    [
        "arm_streak_stop",
        "bandit_learning_curve",
        "trading_ledger",
        "signal_posterior_history",
    ],
)
def test_partitioning_long_runs_preserves_results(spark, small_dir, scale, name):
    assert_same_rows(
        QUERIES[name](spark, small_dir), run_sql(build_standalone_sql(name), small_dir)
    )
