"""Element-wise aggregation of per-task partial sums, such as gradients or cluster totals."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from quipuflow.functions.vectors import from_matrix, to_matrix

PARTIAL_SUMS = "sums array<double>"
# Above this many values, aggregate on the executors before collecting to the driver.
MAX_COLLECTED_NUMBERS = 2**22


def build_partial_sums_batch(values: np.ndarray) -> pa.RecordBatch:
    """Flatten a task's values into a single-row batch with the `PARTIAL_SUMS` schema."""
    return pa.record_batch({"sums": from_matrix(values.reshape(1, -1))})


def merge_partial_sums(
    partial_sums_df: DataFrame, num_tasks: int, size: int
) -> np.ndarray:
    """Return the element-wise sum of `num_tasks` outputs of `build_partial_sums_batch`, each of length `size`."""
    if num_tasks * size <= MAX_COLLECTED_NUMBERS:
        return to_matrix(partial_sums_df.toArrow()["sums"]).sum(axis=0)
    totals_df = (
        partial_sums_df.select(posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
    )
    return totals_df.toArrow().sort_by("pos")["total"].to_numpy()
