"""Order-dependent state per run that stays correct with late or duplicate steps.

A step can arrive arbitrarily late and affects every subsequent step, so a run's history cannot be
discarded, and a single run may be too large for a state store entry. Steps are therefore stored in a table,
and state is snapshotted at each run's last step and at hash-sampled steps. A batch replays only the
affected runs, each from the last snapshot before its earliest step in the batch.

Each run's latest state (its head) is also stored in a compact table bucketed by a hash of the run ID. In-order
steps need only the head, so a batch without late steps reads no history and writes only the affected buckets.
Writes are idempotent: retrying a batch overwrites the same partitions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, pmod, struct, when, xxhash64
from pyspark.sql.types import StructType

from quipuflow.operators.joins import lookup_join
from quipuflow.operators.timeline import Timeline
from quipuflow.plans.decisions.runs import build_step_timeline
from quipuflow.sources.sinks import read_or_empty, write_partitions
from quipuflow.staging import materialize, materialize_summary
from quipuflow.streaming.control import read_batches, write_batch

STEPS_PER_WAYPOINT = 4_096
RUN_BUCKETS = 32
_AFTER_START = "start IS NULL OR step > start.step"


def _is_snapshot_step() -> Column:
    return pmod(xxhash64("run_id", "step"), STEPS_PER_WAYPOINT) == 0


def read_current_state(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """Read the current state table maintained by `RunStateTracker`, with one row per run."""
    return read_or_empty(spark, f"{output_dir}/current", schema).drop("bucket")


@dataclass(frozen=True)
class RunStateTracker:
    """Maintains the `current` table in `output_dir`, partitioned by bucket. The `buckets` count must never change.

    `advance` adds two structs to every step: `saved`, the state before the step, which is passed back as the `opening`
    column when a replay starts there; and `current`, the run's output row if that step is its last.
    """

    output_dir: str
    advance: Callable[[Timeline], Timeline]
    buckets: int = RUN_BUCKETS

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch of steps and update the state of the affected runs."""
        steps = write_batch(batch_df, self.output_dir, "steps", batch_id)
        step_ranges = steps.groupBy("run_id").agg(
            F.min("step").alias("earliest"), F.max("step").alias("latest")
        )
        batch_runs = materialize_summary(
            step_ranges.withColumn(
                "bucket", expr(f"int(pmod(xxhash64(run_id), {self.buckets}))")
            )
        )
        if not (
            buckets := [
                row.bucket for row in batch_runs.select("bucket").distinct().collect()
            ]
        ):
            return
        columns = [*batch_df.columns, "saved", "current"]
        state_schema = (
            self.advance(Timeline(steps, "run_id", col("step")))
            .rows.select(columns)
            .schema
        )
        heads, slots = self._heads(
            batch_df.sparkSession, state_schema, buckets, batch_id
        )
        affected_runs = materialize_summary(
            batch_runs.join(heads.drop("bucket"), "run_id", "left").selectExpr(
                "run_id",
                "bucket",
                "earliest",
                "greatest(latest, head.step) AS latest",
                f"coalesce(first_batch, {batch_id}L) AS first_batch",
                "coalesce(head.step > earliest, false) AS is_late",
                "head AS start",
            )
        )
        if not affected_runs.where("is_late").isEmpty():
            affected_runs, steps = self._rewind(
                affected_runs, steps, state_schema, batch_id
            )
        if slots:
            later_steps = (
                lookup_join(steps, affected_runs, ["run_id"])
                .where(_AFTER_START)
                .select(*batch_df.columns, "start.saved")
            )
            start_steps = (
                affected_runs.where("start IS NOT NULL")
                .select("start.*")
                .drop("current")
            )
            steps = start_steps.union(later_steps).withColumnRenamed("saved", "opening")

        replayed = (
            self.advance(build_step_timeline(steps))
            .join(affected_runs.drop("start"))
            .rows
        )
        step_states = replayed.select(
            *columns, "bucket", "first_batch", expr("step = latest AS is_head")
        )
        snapshots = write_batch(
            step_states.where(col("is_head") | _is_snapshot_step()),
            self.output_dir,
            "states",
            batch_id,
        )
        new_heads = snapshots.where("is_head").select(
            "bucket", "run_id", "first_batch", struct(columns).alias("head")
        )
        self._save(
            new_heads.unionByName(heads.join(batch_runs, "run_id", "left_anti")),
            slots,
            batch_id,
        )

    def _heads(
        self,
        spark: SparkSession,
        state_schema: StructType,
        buckets: list[int],
        batch_id: int,
    ) -> tuple[DataFrame, dict[int, int]]:
        """Return the heads of all runs in `buckets` as they were before this batch, and each bucket's active slot.

        Writes alternate between two slots per bucket, so a retried batch can still read its original starting state.
        """
        head_type = state_schema.simpleString()
        schema = f"run_id bigint, first_batch bigint, head {head_type}, batch_id bigint, bucket int, slot int"
        stored_heads = read_or_empty(spark, f"{self.output_dir}/heads", schema).where(
            col("bucket").isin(buckets)
        )
        prior_heads = stored_heads.where(col("batch_id") < batch_id)
        slots = dict(
            prior_heads.groupBy("bucket").agg(max_by("slot", "batch_id")).collect()
        )
        latest_heads = stored_heads.where(
            expr("2 * bucket + slot").isin(
                [2 * bucket + slot for bucket, slot in slots.items()]
            )
        )
        return latest_heads.select("bucket", "run_id", "first_batch", "head"), slots

    def _rewind(
        self,
        affected_runs: DataFrame,
        batch_steps: DataFrame,
        state_schema: StructType,
        batch_id: int,
    ) -> tuple[DataFrame, DataFrame]:
        """Reset each late run's `start` to its last unaffected snapshot; return the runs and the steps stored since.

        A replay rewrites every snapshot in its range, so the latest version of a snapshot is valid.
        """
        spark = batch_steps.sparkSession
        late_runs = materialize_summary(
            affected_runs.where("is_late").select("run_id", "earliest", "first_batch")
        )
        first_batch = late_runs.agg(F.min("first_batch")).first()[0]
        stored_snapshots = read_batches(
            spark, self.output_dir, "states", first_batch, batch_id - 1, state_schema
        )
        snapshots = materialize(lookup_join(stored_snapshots, late_runs, ["run_id"]))
        eligible_sort_key = when(
            _is_snapshot_step() & expr("step <= earliest"), struct("step", "batch_id")
        )
        start_snapshots = snapshots.groupBy("run_id").agg(
            max_by(struct(state_schema.names), eligible_sort_key).alias("waypoint")
        )
        rewound_runs = affected_runs.join(start_snapshots, "run_id", "left").withColumn(
            "start", expr("if(is_late, waypoint, start)")
        )
        affected_runs = materialize_summary(rewound_runs.drop("waypoint"))
        # Any batch with steps after the replay start also saved a snapshot after it.
        stale_snapshots = lookup_join(
            snapshots.select("run_id", "step", "batch_id"), affected_runs, ["run_id"]
        ).where(_AFTER_START)
        min_batch_id = stale_snapshots.agg(F.min("batch_id")).first()[0]
        return affected_runs, read_batches(
            spark, self.output_dir, "steps", min_batch_id, batch_id, batch_steps.schema
        )

    def _save(self, heads: DataFrame, slots: dict[int, int], batch_id: int) -> None:
        """Overwrite the affected buckets in `current` and their inactive slots in `heads`."""
        inactive_slot = (
            col("bucket")
            .isin([bucket for bucket, slot in slots.items() if slot == 0])
            .cast("int")
        )
        metadata_columns = {
            "batch_id": lit(batch_id).cast("bigint"),
            "slot": inactive_slot,
        }
        heads = materialize(
            heads.withColumns(metadata_columns).hint("rebalance", "bucket")
        )
        write_partitions(heads, self.output_dir, "heads", "bucket", "slot")
        write_partitions(
            heads.select("bucket", "run_id", "head.current.*"),
            self.output_dir,
            "current",
            "bucket",
        )
