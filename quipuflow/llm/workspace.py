"""Helpers for multi-step operators: temporary storage for intermediate tables, and skew-tolerant joins."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quipuflow.staging import new_staging_path, settings, stage

Store = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    # Split skewed join partitions across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A step's shuffle files are no longer needed once its output is staged.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that stages a DataFrame in a new shared directory, where it survives executor loss.

    The directory is deleted on exit, so write the final result with `staging.stage` instead.
    """
    staging_dir = new_staging_path(spark, "workspace")
    table_ids = count()
    try:
        with settings(spark, _STEP_SETTINGS):
            yield lambda df: stage(df, f"{staging_dir}/{next(table_ids)}")
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)


def aggregate_for_skew_join(df: DataFrame, key: str, **measures: Column) -> DataFrame:
    """Aggregate `measures` by `key`, for joining back to a DataFrame that may be skewed on that key.

    Spark splits skewed partitions only when the join itself shuffles both sides, and it skips the shuffle for a
    side that is already grouped by the join key. Emitting the key as an aggregate forces that shuffle.
    """
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    return (
        df.groupBy(col(key).alias("_group"))
        .agg(F.max(key).alias(key), *agg_exprs)
        .drop("_group")
    )


def join_texts(
    texts: DataFrame, annotations: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join narrow `annotations` (at most one per `key`) to `texts`. A shuffle hash join avoids sorting the texts."""
    return texts.join(annotations.hint("shuffle_hash"), key, how)
