"""Helpers for starting streaming queries and writing micro-batches idempotently."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quipuflow.session import STATE_STORE_SETTINGS
from quipuflow.sources.sinks import write_table
from quipuflow.staging import settings


@dataclass(frozen=True)
class Pace:
    """Streaming trigger settings: a processing-time trigger if `interval` is set, otherwise `availableNow`."""

    interval: str | None = None
    files_per_batch: int | None = None


def start(
    writer: DataStreamWriter, output_dir: str, trigger_config: Pace
) -> StreamingQuery:
    """Start a streaming query that checkpoints under `output_dir` and resumes from there on restart.

    State is stored on disk, unless the session configures its own state store.
    """
    spark = SparkSession.active()
    defaults = {
        name: value
        for name, value in STATE_STORE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    with settings(spark, defaults):
        return (
            writer.option("checkpointLocation", f"{output_dir}/progress")
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_dir: str,
    trigger_config: Pace,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` with each micro-batch and its ID."""
    return start(df.writeStream.foreachBatch(process_batch), output_dir, trigger_config)


def write_batch(df: DataFrame, output_dir: str, table: str, batch_id: int) -> DataFrame:
    """Write a micro-batch to its own partition of `table`. A retry overwrites the same partition."""
    return write_table(df, f"{output_dir}/{table}", f"batch_id={batch_id}")


def read_batches(
    spark: SparkSession,
    output_dir: str,
    table: str,
    first_id: int,
    last_id: int,
    schema: StructType | None = None,
) -> DataFrame:
    """Read micro-batches `first_id` to `last_id` (inclusive) from `table`, with their `batch_id` column."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{output_dir}/{table}").where(
        col("batch_id").between(first_id, last_id)
    )
