"""Track the current state of each bandit and trading run from the decision log stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, least, struct, when
from pyspark.sql.streaming import StreamingQuery

from quipuflow.functions.aggregates import build_struct
from quipuflow.operators.timeline import Timeline, min_before
from quipuflow.plans.decisions import bandits, trading
from quipuflow.plans.decisions.runs import get_initial_state_field
from quipuflow.sources.tables import DECISION_LOG
from quipuflow.staging import new_staging_path
from quipuflow.streaming.control import Pace, start_foreach_batch
from quipuflow.streaming.replay import RUN_BUCKETS, RunStateTracker, read_current_state

ARM_STATE_SCHEMA = ", ".join(
    [
        "run_id bigint, last_step bigint",
        *(f"{name} bigint" for name in bandits.PULL_COLUMNS),
        *(f"{name} double" for name in bandits.VALUE_COLUMNS),
        "leader int, final_streak bigint, stop_step bigint",
    ]
)
POSITION_SCHEMA = "run_id bigint, last_step bigint, last_price double, trades bigint, shares int, cash double, wealth double"


def _update_arm_state(runs: Timeline) -> Timeline:
    candidate_stop_step = when(
        col("streak_trails") == bandits.TRAILS.length, col("step")
    )
    return (
        bandits.with_streaks(bandits.with_arm_values(runs), [bandits.TRAILS])
        .scan(earlier_stop=min_before(candidate_stop_step))
        .with_columns(
            earlier_stop=least(
                "earlier_stop", get_initial_state_field(runs, "earlier_stop", None)
            )
        )
        .with_columns(
            saved=struct(*bandits.PRIOR_TOTAL_COLUMNS, "reset_trails", "earlier_stop"),
            current=build_struct(
                last_step=col("step"),
                **{
                    name: col(name)
                    for name in bandits.PULL_COLUMNS + bandits.VALUE_COLUMNS
                },
                leader=bandits.get_best_arm(),
                final_streak=col("streak_trails"),
                stop_step=least("earlier_stop", candidate_stop_step),
            ),
        )
    )


def _update_position_state(runs: Timeline) -> Timeline:
    """Compute the position held before each tick, since the tick's own signal executes at the next price."""
    return trading.with_cash(runs, trading.MARKED_TO_MARKET).with_columns(
        saved=struct("held", "earlier_cash", "earlier_trades"),
        current=build_struct(
            last_step=col("step"),
            last_price=col("price"),
            trades=col("earlier_trades"),
            shares=col("held"),
            cash=trading.round_money(col("earlier_cash")),
            wealth=trading.round_money(expr("earlier_cash + held * price")),
        ),
    )


def track_arms(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    pace: Pace = Pace(),
    buckets: int = RUN_BUCKETS,
) -> StreamingQuery:
    """Maintain each bandit run's arm values, best arm and stopping streak in the `current` table.

    `buckets` sets the number of buckets in the table.
    """
    pulls_df = bandits.filter_valid_pulls(
        DECISION_LOG.stream(spark, log_path, pace.files_per_batch)
    )
    return start_foreach_batch(
        pulls_df,
        RunStateTracker(output_dir, _update_arm_state, buckets).update,
        output_dir,
        pace,
    )


def track_positions(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    pace: Pace = Pace(),
    buckets: int = RUN_BUCKETS,
) -> StreamingQuery:
    """Maintain each trading run's shares, cash and wealth in the `current` table.

    `buckets` sets the number of buckets in the table.
    """
    ticks_df = trading.filter_valid_ticks(
        DECISION_LOG.stream(spark, log_path, pace.files_per_batch)
    )
    return start_foreach_batch(
        ticks_df,
        RunStateTracker(output_dir, _update_position_state, buckets).update,
        output_dir,
        pace,
    )


def arm_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire decision log and return the final state of each bandit run."""
    output_dir = new_staging_path(spark, "arm-states")
    track_arms(spark, DECISION_LOG.location(data_dir), output_dir).awaitTermination()
    return read_current_state(spark, output_dir, ARM_STATE_SCHEMA)


def trading_position_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire decision log and return the final position of each trading run."""
    output_dir = new_staging_path(spark, "positions")
    track_positions(
        spark, DECISION_LOG.location(data_dir), output_dir
    ).awaitTermination()
    return read_current_state(spark, output_dir, POSITION_SCHEMA)
