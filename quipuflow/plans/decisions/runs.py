"""Helpers for replaying a run's steps from the beginning or from saved state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from quipuflow.operators.timeline import Timeline


def build_step_timeline(steps: DataFrame) -> Timeline:
    """Build a deduplicated timeline keyed by `run_id` and ordered by `step`."""
    return Timeline.of(steps, "run_id", col("step"))


def get_initial_state_field(
    timeline: Timeline, field: str, default: float | None
) -> Column:
    """Return a field of the run's initial state (the `opening` struct), or `default` if absent or null."""
    saved_values = [col("opening")[field]] if "opening" in timeline.rows.columns else []
    return coalesce(*saved_values, lit(default))
