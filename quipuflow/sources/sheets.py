"""Readers for manually maintained tables, supplied as XLSX or Parquet with inconsistent header names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, coalesce, col, lit, when
from pyspark.sql.types import StructType

from quipuflow.operators.ordering import with_row_number
from quipuflow.sources.files import read_folder
from quipuflow.sources.tables import Table
from quipuflow.sources.workbooks import (
    named_cell,
    get_rejected_workbooks,
    extract_sheet_blocks,
    explode_sheet_rows,
)
from quipuflow.staging import materialize


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and upper-case column names, replacing blank names with `V<position>`."""
    names = [
        name.strip().upper() or f"V{position}"
        for position, name in enumerate(df.columns, start=1)
    ]
    if len(set(names)) < len(names):
        raise ValueError(f"Columns differ only in case or padding: {df.columns}")
    return df.toDF(*names)


def read_sheet(
    spark: SparkSession,
    path: str,
    table: Table,
    aliases: Mapping[str, str],
    sheet: str | int = 1,
) -> DataFrame:
    """Read `table` with its declared schema from Parquet, or from workbooks if `path` ends in `.xlsx`.

    Columns are matched by name or alias, ignoring case and surrounding whitespace. Values that cannot be
    cast become null. For workbooks, the table's key is a row number ordered by file path and sheet row.
    """
    schema, (key_column,) = StructType.fromDDL(table.schema), table.key
    accepted_headers = {
        name: (name.upper(), aliases.get(name, name).upper()) for name in schema.names
    }
    if path.endswith(".xlsx"):
        df = _read_workbook_columns(spark, path, sheet, key_column, accepted_headers)
    else:
        df = _read_parquet_columns(spark, path, accepted_headers)
    return df.select(*(col(field.name).try_cast(field.dataType) for field in schema))


def _read_parquet_columns(
    spark: SparkSession, path: str, accepted_headers: dict[str, tuple[str, str]]
) -> DataFrame:
    df = normalize_headers(spark.read.parquet(path))
    renames = {
        header: name
        for name, headers in accepted_headers.items()
        for header in headers
        if header in df.columns
    }
    if missing_columns := accepted_headers.keys() - renames.values():
        raise ValueError(f"{path} lacks the columns {sorted(missing_columns)}.")
    return df.withColumnsRenamed(renames)


def _read_workbook_columns(
    spark: SparkSession,
    path: str,
    sheet: str | int,
    key_column: str,
    accepted_headers: dict[str, tuple[str, str]],
) -> DataFrame:
    blocks = materialize(
        extract_sheet_blocks(read_folder(spark, path), sheet, with_time=True)
    )
    required = {
        name: headers
        for name, headers in accepted_headers.items()
        if name != key_column
    }
    checks = (
        when(~arrays_overlap("header", lit(list(headers))), f"no {name}")
        for name, headers in required.items()
    )
    validated_df = blocks.withColumn("problem", coalesce("problem", *checks))
    if rejected := get_rejected_workbooks(validated_df).first():
        raise ValueError(f"Cannot read {rejected.file_path}: {rejected.problem}.")
    columns = (
        coalesce(*map(named_cell, headers))["cell_text"].alias(name)
        for name, headers in required.items()
    )
    return with_row_number(
        explode_sheet_rows(blocks).select("file_path", "row_no", *columns),
        ["file_path", "row_no"],
        key_column,
    )
