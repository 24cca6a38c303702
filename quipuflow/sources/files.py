"""Read files into DataFrames as binary content."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, regexp_replace, xxhash64

from quipuflow.sources.tables import SHEET_FILES


def read_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively read the files in `folder` whose names match `pattern`, using the uploads table schema.

    `file_id` is a hash of the path, so it stays stable as files are added. Spark skips zero-byte
    files.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(folder).select(
        xxhash64("path").alias("file_id"),
        col("path").alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        col("content").alias("file_bytes"),
    )


def read_uploads(spark: SparkSession, path: str, from_folder: bool) -> DataFrame:
    """Read uploads from a folder of raw files or from a Parquet table of their binary content."""
    return read_folder(spark, path) if from_folder else SHEET_FILES.read(spark, path)


def decode_utf8(binary_col: str) -> Column:
    """Decode a binary column as UTF-8, stripping the byte-order mark and replacing invalid bytes with U+FFFD."""
    return regexp_replace(
        make_valid_utf8(col(binary_col).cast("string")), r"\A\x{FEFF}", ""
    )
