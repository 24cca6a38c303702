"""Output writers. A job writes named tables to its output directory and leaves other contents untouched."""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from quipuflow.staging import run_concurrently, create_local_dataframe

# CSV options for a lossless write/read round trip.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Keeps each file within spreadsheet row limits and small enough for one task, as multiline CSV is not splittable.
CSV_RECORDS_PER_FILE = 1_000_000


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table `name` with `rows` and read it back."""
    path = f"{folder}/{name}"
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_partitions(
    rows: DataFrame, folder: str, name: str, *partition_by: str
) -> None:
    """Overwrite only the partitions of the Parquet table `name` that are present in `rows`."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(f"{folder}/{name}")


def write_tables(
    spark: SparkSession, folder: str, **tables: DataFrame | Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Write independent tables concurrently and read each one back.

    If building a DataFrame triggers Spark jobs, pass a callable so that those jobs also run concurrently.
    """

    def write(name: str) -> DataFrame:
        source = tables[name]
        return write_table(
            source if isinstance(source, DataFrame) else source(), folder, name
        )

    return dict(
        zip(tables, run_concurrently(spark, *(partial(write, name) for name in tables)))
    )


def build_csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for UTF-8 CSV files, each with a header and at most `CSV_RECORDS_PER_FILE` records."""
    return rows.write.format("csv").options(
        **_CSV_DIALECT, maxRecordsPerFile=CSV_RECORDS_PER_FILE
    )


def build_csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for files written with `build_csv_writer`."""
    # Use a null marker that matches no field, so unquoted empty fields are null and `""` stays an empty string.
    return spark.read.format("csv").options(
        **_CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
    )


def write_csv(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the CSV table `name` with `rows` and read it back. Sort order is preserved across files."""
    build_csv_writer(rows).mode("overwrite").save(f"{folder}/{name}")
    return (
        build_csv_reader(rows.sparkSession).schema(rows.schema).load(f"{folder}/{name}")
    )


def write_text(spark: SparkSession, text: str, folder: str, name: str) -> DataFrame:
    """Write a short string to a single file in the directory `name` and read it back as one row."""
    path = f"{folder}/{name}"
    create_local_dataframe(spark, "value string", [(text,)]).write.mode(
        "overwrite"
    ).text(path)
    return spark.read.text(path, wholetext=True)


def read_or_empty(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    reader: DataFrameReader | None = None,
) -> DataFrame:
    """Read the table at `path`, or return an empty DataFrame if it does not exist. `reader` defaults to Parquet."""
    if not _path_exists(spark, path):
        return create_local_dataframe(spark, schema, [])
    return (reader or spark.read.format("parquet")).schema(schema).load(path)


def _path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).exists(hadoop_path)
