"""Multi-armed bandit analytics: per-arm rewards, best arm and early stopping points."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    try_divide,
    when,
)

from quipuflow.functions.aggregates import build_struct
from quipuflow.functions.numbers import is_finite, fast_round
from quipuflow.operators.statistics import aggregate_to_rows
from quipuflow.operators.timeline import Timeline, last_non_null_before, sum_before
from quipuflow.plans.decisions.runs import build_step_timeline, get_initial_state_field

ARMS = (1, 2, 3, 4)
PULL_COLUMNS = [f"pulls_{arm}" for arm in ARMS]
VALUE_COLUMNS = [f"value_{arm}" for arm in ARMS]
# Cumulative pull count and reward for each arm, excluding the current pull.
PRIOR_TOTAL_COLUMNS = [
    f"earlier_{total}_{arm}" for arm in ARMS for total in ("pulls", "rewards")
]
# Compare arm values at this precision so floating-point summation order cannot affect ties.
VALUE_DECIMAL_PLACES = 9


@dataclass(frozen=True)
class StopRule:
    """Stop once `arm` `trails` or `leads` the best other arm by more than `margin` for `length` consecutive pulls."""

    name: str
    arm: int = 4
    margin: float = 0.05
    length: int = 100

    def holds(self) -> Column:
        """Return whether the current arm values meet the margin condition, extending the streak."""
        value_column = f"value_{self.arm}"
        lead = col(value_column) - greatest(
            *(column for column in VALUE_COLUMNS if column != value_column)
        )
        return (
            fast_round(
                {"trails": -lead, "leads": lead}[self.name], VALUE_DECIMAL_PLACES
            )
            > self.margin
        )


TRAILS = StopRule("trails")
LEADS = StopRule("leads")


def filter_valid_pulls(decision_log: DataFrame) -> DataFrame:
    """Return bandit steps with a valid arm and a finite reward, without deduplicating."""
    is_valid = (
        (col("kind") == "bandit") & col("choice").isin(*ARMS) & is_finite("reward")
    )
    return decision_log.where(is_valid).select("run_id", "step", "choice", "reward")


def get_best_arm() -> Column:
    """Return the arm with the highest value, breaking ties by lowest arm number."""
    sort_keys = (
        build_struct(
            deficit=-fast_round(col(f"value_{arm}"), VALUE_DECIMAL_PLACES), arm=arm
        )
        for arm in ARMS
    )
    return least(*sort_keys)["arm"]


def with_arm_values(timeline: Timeline) -> Timeline:
    """Add `round_no`, `prior_mean`, and each arm's running pull count and mean reward through the current row."""
    increments, running_stats = {}, {}
    for arm in ARMS:
        pull_sql = f"int(choice = {arm})"
        reward_sql = f"if(choice = {arm}, reward, 0)"
        increments |= {
            f"earlier_pulls_{arm}": pull_sql,
            f"earlier_rewards_{arm}": reward_sql,
        }
        running_stats[f"pulls_{arm}"] = pull_count = expr(
            f"earlier_pulls_{arm} + {pull_sql}"
        )
        running_stats[f"value_{arm}"] = expr(
            f"earlier_rewards_{arm} + {reward_sql}"
        ) / greatest(pull_count, lit(1))
    prior_pulls = sum(col(f"earlier_pulls_{arm}") for arm in ARMS)
    prior_rewards = sum(col(f"earlier_rewards_{arm}") for arm in ARMS)
    return (
        timeline.scan(
            **{name: sum_before(expr(sql)) for name, sql in increments.items()}
        )
        .with_columns(
            **{
                name: col(name) + get_initial_state_field(timeline, name, 0)
                for name in increments
            }
        )
        .with_columns(
            round_no=prior_pulls + 1,
            prior_mean=try_divide(prior_rewards, prior_pulls),
            **running_stats,
        )
    )


def with_streaks(timeline: Timeline, rules: Sequence[StopRule]) -> Timeline:
    """For each rule, add `streak_<name>` and `reset_<name>` (the last prior `round_no` that reset the streak)."""
    resets = {
        f"reset_{rule.name}": last_non_null_before(
            expr(f"if({rule.name}, NULL, round_no)")
        )
        for rule in rules
    }
    return (
        timeline.with_columns(**{rule.name: rule.holds() for rule in rules})
        .scan(**resets)
        .with_columns(
            **{
                name: coalesce(name, get_initial_state_field(timeline, name, 0))
                for name in resets
            }
        )
        .with_columns(
            **{
                f"streak_{rule.name}": expr(
                    f"if({rule.name}, round_no - reset_{rule.name}, 0)"
                )
                for rule in rules
            }
        )
    )


def history(decision_log: DataFrame) -> DataFrame:
    """Return each pull with the updated state of all arms and the mean of the preceding rewards."""
    arm_values = with_arm_values(
        build_step_timeline(filter_valid_pulls(decision_log))
    ).rows
    return arm_values.select(
        "run_id",
        "step",
        "round_no",
        "choice",
        "reward",
        "prior_mean",
        *PULL_COLUMNS,
        *VALUE_COLUMNS,
    )


def find_stopping_points(
    decision_log: DataFrame, rules: Sequence[StopRule] = (TRAILS, LEADS)
) -> DataFrame:
    """Return the first stopping point, longest streak and final streak for each run and rule."""

    def build_rule_summary(rule: StopRule) -> Column:
        streak = col(f"streak_{rule.name}")
        return build_struct(
            rule_name=rule.name,
            stop_step=F.min(when(streak == rule.length, col("step"))),
            stop_round=F.min(when(streak == rule.length, col("round_no"))),
            longest_streak=F.max(streak),
            final_streak=max_by(streak, "step"),
        )

    streaks = with_streaks(
        with_arm_values(build_step_timeline(filter_valid_pulls(decision_log))), rules
    ).rows
    return aggregate_to_rows(streaks, ["run_id"], list(map(build_rule_summary, rules)))


def _compute_final_arm_values(distinct_pulls: DataFrame) -> DataFrame:
    counts = (expr(f"count_if(choice = {arm}) AS pulls_{arm}") for arm in ARMS)
    means = (
        expr(f"coalesce(avg(reward) FILTER (WHERE choice = {arm}), 0) AS value_{arm}")
        for arm in ARMS
    )
    return (
        distinct_pulls.groupBy("run_id")
        .agg(*counts, *means)
        .withColumn("leader", get_best_arm())
    )


def summarize_arms(decision_log: DataFrame) -> DataFrame:
    """Return the final pull count and mean reward per run and arm. Arms with no pulls have a mean of 0."""
    arm_structs = (
        build_struct(
            arm=arm, pulls=col(f"pulls_{arm}"), mean_reward=col(f"value_{arm}")
        )
        for arm in ARMS
    )
    arm_stats = _compute_final_arm_values(
        filter_valid_pulls(decision_log).distinct()
    ).select("*", inline(array(*arm_structs)))
    share_sql = f"pulls / ({' + '.join(PULL_COLUMNS)}) AS pull_share"
    return arm_stats.selectExpr(
        "run_id", "arm", "pulls", "mean_reward", share_sql, "arm = leader AS is_leader"
    )


def compute_learning_curve(decision_log: DataFrame) -> DataFrame:
    """Aggregate runs by `round_no` into mean reward and selection rates for each arm and the final best arm."""
    timeline = build_step_timeline(filter_valid_pulls(decision_log))
    best_arms = _compute_final_arm_values(timeline.rows).select("run_id", "leader")
    numbered_pulls = timeline.scan(earlier=sum_before(lit(1))).join(best_arms).rows
    return numbered_pulls.groupBy(expr("earlier + 1 AS round_no")).agg(
        count("*").alias("runs"),
        avg("reward").alias("mean_reward"),
        *(expr(f"avg(int(choice = {arm})) AS share_{arm}") for arm in ARMS),
        expr("avg(int(choice = leader)) AS leader_share"),
    )
