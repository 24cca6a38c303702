"""Helpers shared by the tests."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quipuflow.sources.tables import Table


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Create an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame with three partitions from tuples."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema).repartition(
        3
    )


def collect_tuples(df: DataFrame, *sort_cols: str) -> list[tuple]:
    """Collect rows as tuples, sorted by `sort_cols` (default: the first column)."""
    table = df.toArrow().sort_by(
        [(name, "ascending") for name in sort_cols or df.columns[:1]]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all scalar columns, with floats last so that floating-point noise cannot change the order."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in scalar_fields])


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        _assert_same_values(
            f"lengths of {name}",
            pc.list_value_length(actual),
            pc.list_value_length(expected),
            0,
        )
        _assert_same_values(
            name, pc.list_flatten(actual), pc.list_flatten(expected), tolerance
        )
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=tolerance, atol=tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null(), err_msg=name
        )


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{_type_name(data_type.value_type)}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames or Arrow tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        _assert_same_values(name, actual_col, expected_col, tolerance)


def approx(value, tolerance: float = 1e-9):
    """Apply `pytest.approx` to floats, recursing into nested lists and tuples."""
    if isinstance(value, (list, tuple)):
        return type(value)(approx(item, tolerance) for item in value)
    return (
        pytest.approx(value, rel=tolerance, abs=tolerance)
        if isinstance(value, float)
        else value
    )


def write_rows(
    output_dir: Path, table: Table, rows, file_name: str | None = None
) -> str:
    """Write tuples to a Parquet file using a standard table's schema and return the path."""
    output_dir.mkdir(exist_ok=True)
    path = str(output_dir / file_name) if file_name else table.location(output_dir)
    pq.write_table(create_arrow_table(table.schema, rows), path)
    return path


def read_rows(data_dir: str, table: Table) -> list[dict]:
    """Read a standard table's rows, deduplicated by key."""
    rows = pq.read_table(table.location(data_dir)).to_pylist()
    return list({tuple(row[name] for name in table.key): row for row in rows}.values())


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by `sort_cols` (default: the first column)."""
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(sort_cols) or df.columns[0], ignore_index=True)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on `df`, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()
