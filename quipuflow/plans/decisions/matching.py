"""Probability matching backtest: bet on a price rise with a probability updated from the recorded outcomes.

The probability is clamped after every step, so it cannot be computed as a cumulative sum. However, any sequence of
updates reduces to one shift-and-clamp transform, and these transforms compose, so long runs are processed in blocks.
Probabilities are represented as integer percentages to keep sums exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, collect_list, expr, struct

from quipuflow.plans.decisions.bets import filter_valid_bets
from quipuflow.plans.decisions.runs import build_step_timeline
from quipuflow.staging import materialize

# Initial probability of a rise, step size per outcome, and lower and upper bounds.
FIRST_PERCENT = 50
STEP_PERCENT = 4
LEAST_PERCENT = 1
MOST_PERCENT = 99
BETTING_STRATEGIES = ("recorded", "random", "matching")

_PERCENT_DELTA_SQL = f"if(rose, {STEP_PERCENT}, -{STEP_PERCENT})"


def _build_percent_update_sql(percent_sql: str) -> str:
    return f"least(greatest({percent_sql} + {_PERCENT_DELTA_SQL}, {LEAST_PERCENT}), {MOST_PERCENT})"


def backtest_probability_matching(decision_log: DataFrame) -> DataFrame:
    """Return each run's bet count, recorded hits, expected random and matching hits, and `final_prob_up`.

    Outcomes are treated as binary (rise or no rise), so a bet on a fall is also correct when the price is flat.
    """
    bet = expr("struct(outcome = 1 AS rose, (choice = 1) = (outcome = 1) AS hit)")
    blocks = materialize(
        build_step_timeline(filter_valid_bets(decision_log))
        .in_blocks(bet)
        .selectExpr(
            "run_id",
            "block",
            "values.rose AS rises",
            "size(array_remove(values.hit, false)) AS hits",
        )
    )
    block_transform = struct(
        expr(
            f"aggregate(rises, 0, (shift, rose) -> shift + {_PERCENT_DELTA_SQL}) AS shift"
        ),
        expr(
            f"aggregate(rises, {LEAST_PERCENT}, (p, rose) -> {_build_percent_update_sql('p')}) AS low"
        ),
        expr(
            f"aggregate(rises, {MOST_PERCENT}, (p, rose) -> {_build_percent_update_sql('p')}) AS high"
        ),
    )
    preceding_window = (
        Window.partitionBy("run_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_state_sql = f"aggregate(earlier, {FIRST_PERCENT}, (p, e) -> least(greatest(p + e.shift, e.low), e.high)) AS opening"
    initial_states = (
        blocks.select("run_id", "block", block_transform.alias("effect"))
        .withColumn("earlier", collect_list("effect").over(preceding_window))
        .selectExpr("run_id", "block", initial_state_sql)
    )
    update_sql = f"struct({_build_percent_update_sql('so_far.p')} AS p, so_far.won + if(rose, so_far.p, 100 - so_far.p) AS won)"
    final_state = expr(
        f"aggregate(rises, struct(opening AS p, 0L AS won), (so_far, rose) -> {update_sql})"
    )
    return (
        blocks.join(initial_states, ["run_id", "block"])
        .withColumn("closing", final_state)
        .groupBy("run_id")
        .agg(
            expr("sum(size(rises)) AS bets"),
            expr("sum(hits) AS recorded_hits"),
            expr("sum(size(rises)) / 2 AS random_hits"),
            expr("sum(closing.won) / 100 AS matching_hits"),
            expr("max_by(closing.p, block) / 100 AS final_prob_up"),
        )
    )


def compute_mean_hits(backtest_results: DataFrame) -> DataFrame:
    """Return `mean_hits` across runs for each betting strategy (the `way` column)."""
    means = backtest_results.agg(
        *(avg(f"{strategy}_hits").alias(strategy) for strategy in BETTING_STRATEGIES)
    )
    return means.unpivot([], list(BETTING_STRATEGIES), "way", "mean_hits")
