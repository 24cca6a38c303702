"""Utilities for materializing intermediate results, limiting broadcast sizes and managing parallelism."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.util import inheritable_thread_target

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Upper limits on the data collected to the driver for a broadcast.
BROADCAST_ROWS = 50_000
BROADCAST_BYTES = 32 * 2**20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22

FEW_FILES = 32
SMALL_INPUT_BYTES = 128 * 2**20


def get_staging_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave the setting out; it gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and configured_dir.split(":")[-1].strip("/") not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="quipuflow-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the staging directory."""
    return f"{get_staging_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to the staging directory so that it survives executor loss."""
    get_staging_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `frame` as Parquet, which provides compression, size statistics and column pruning."""
    spark = frame.sparkSession
    path = path or new_staging_path(spark, "staged")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, (StringType, BinaryType)):
        return coalesce(octet_length(value).cast("bigint"), lit(0))
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return coalesce(array_size(value).cast("bigint") * 8, lit(0))
    if isinstance(kind, ArrayType):
        zero = lit(0).cast("bigint")
        total_bytes = aggregate(
            value,
            zero,
            lambda acc, item: acc + _estimate_value_bytes(item, kind.elementType),
        )
        return coalesce(total_bytes, zero)
    return lit(8)


def estimate_row_bytes(frame: DataFrame) -> Column:
    """Estimate the in-memory size of each row of `frame`, in bytes."""
    return _estimate_value_bytes(struct("*"), frame.schema)


def fits_broadcast(frame: DataFrame) -> bool:
    """Check whether `frame` is within the broadcast limits, collecting only its estimated row sizes."""
    sizes = (
        frame.select(estimate_row_bytes(frame)).limit(BROADCAST_ROWS + 1).toArrow()[0]
    )
    return len(sizes) <= BROADCAST_ROWS and sizes.to_numpy().sum() <= BROADCAST_BYTES


def collect_if_small(frame: DataFrame) -> pa.Table | None:
    """Collect `frame` as an Arrow table if it is within the broadcast limits, otherwise return None.

    The limits also bound how much is fetched. Narrow rows need a single job. For a row that exceeds the
    per-row byte budget, that job fetches only its size, and a second job collects the table if it fits.
    """
    sized_df = frame.select(
        struct("*").cast(frame.schema.toNullable()).alias("row"),
        estimate_row_bytes(frame).alias("size"),
    )
    narrow_row_expr = f"if(size <= {BROADCAST_BYTES // BROADCAST_ROWS}, row, NULL)"
    rows, sizes = (
        sized_df.selectExpr(narrow_row_expr, "size")
        .limit(BROADCAST_ROWS + 1)
        .toArrow()
        .columns
    )
    if len(sizes) > BROADCAST_ROWS or sizes.to_numpy().sum() > BROADCAST_BYTES:
        return None
    return (
        frame.toArrow() if rows.null_count else pa.table(rows.flatten(), frame.columns)
    )


def materialize_summary(summary: DataFrame, costly: bool = False) -> DataFrame:
    """Materialize a summary of unknown size for reuse.

    A summary within the broadcast limits is returned as a local DataFrame (`isLocal()`), which joins can
    broadcast. A larger one is checkpointed to the staging directory. The size check causes a large
    summary to be computed twice; set `costly` to checkpoint it first and avoid the recomputation.
    """
    summary = materialize(summary) if costly else summary
    if (arrow_table := collect_if_small(summary)) is not None:
        return summary.sparkSession.createDataFrame(arrow_table, summary.schema)
    return summary if costly else materialize(summary)


class BroadcastObject:
    """A broadcast variable for an object of bounded size, such as a model, serialized with its class by cloudpickle."""

    def __init__(self, spark: SparkSession, value: Any):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Any:
        """The deserialized object, for use inside a task."""
        return cloudpickle.loads(self._pickled.value)


def create_local_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small local DataFrame, e.g. of model parameters, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ensure_min_partitions(frame: DataFrame) -> DataFrame:
    """Repartition to one partition per core if `frame` is read from a few small files.

    This parallelizes expensive per-row work. Spark already splits larger files.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    if frame.isStreaming or not 0 < len(frame.inputFiles()) < min(
        parallelism, FEW_FILES
    ):
        return frame
    sources = frame._jdf.queryExecution().analyzed().collectLeaves()
    max_source_bytes = max(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
    return (
        frame.repartition(parallelism)
        if max_source_bytes <= SMALL_INPUT_BYTES
        else frame
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batch size for wide rows, unless the session already configures it."""
    return settings(
        spark,
        {
            BATCH_BYTES_SETTING: spark.conf.get(BATCH_BYTES_SETTING, None)
            or str(BATCH_BYTES)
        },
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
