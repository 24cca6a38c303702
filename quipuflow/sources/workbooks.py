"""Read one sheet from each of many workbooks as rows or cells, and report rejected files.

Spark tasks parse the files into row blocks. All further processing, from normalizing headers to
exploding cells, uses Spark SQL.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    get,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quipuflow.functions.text import normalize_header
from quipuflow.sources.xlsx import EMPTY_CELL, MissingSheetError, Workbook
from quipuflow.staging import ensure_min_partitions

CELLS_PER_BLOCK = 20_000

_BLOCK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_path": pa.string(),
        "problem": pa.string(),
        "header": pa.list_(pa.string()),
        "first_row_no": pa.int32(),
        "rows": pa.list_(
            pa.list_(pa.struct({"cell_type": pa.string(), "cell_text": pa.string()}))
        ),
    }
)


def _iter_row_blocks(
    content: bytes | None, sheet: str | int, with_time: bool
) -> Iterator[dict]:
    """Yield a sheet's data rows in blocks, or a single block containing only the rejection reason."""
    try:
        cells_by_row = (
            Workbook(content, with_time).cells(sheet) if content is not None else None
        )
    except MissingSheetError:
        yield {"problem": "missing_sheet"}
        return
    except MemoryError:
        raise
    except Exception:
        # Corrupt files raise many different exception types from the ZIP, zlib and XML readers.
        yield {"problem": "unreadable"}
        return
    if not cells_by_row or max(cells_by_row) == 1:
        yield {"problem": "no_content" if cells_by_row is None else "empty_sheet"}
        return

    column_numbers = range(1, max(map(max, cells_by_row.values())) + 1)

    def get_padded_row(row_no: int) -> list:
        cells = cells_by_row.get(row_no, {})
        return [cells.get(column_no, EMPTY_CELL) for column_no in column_numbers]

    header = [text for _, text in get_padded_row(1)]
    row_numbers = range(2, max(cells_by_row) + 1)
    rows_per_block = max(CELLS_PER_BLOCK // len(column_numbers), 1)
    for offset in range(0, len(row_numbers), rows_per_block):
        rows = list(map(get_padded_row, row_numbers[offset : offset + rows_per_block]))
        yield {"header": header, "first_row_no": offset + 1, "rows": rows}


def extract_sheet_blocks(
    files_df: DataFrame, sheet: str | int, with_time: bool = False
) -> DataFrame:
    """Parse one sheet of every `.xlsx` file into row blocks, selecting it by name or 1-based position.

    The cell range runs from A1 to the last stored value, and row 1 is the header. Datetimes are truncated
    to dates unless `with_time` is set. Materialize the result before deriving more than one DataFrame from it.
    """

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, file_path, content in zip(*batch.columns):
                base_record = {
                    "file_id": file_id.as_py(),
                    "file_path": file_path.as_py(),
                    "first_row_no": 1,
                }
                for block in _iter_row_blocks(content.as_py(), sheet, with_time):
                    yield pa.RecordBatch.from_pylist(
                        [base_record | block], _BLOCK_SCHEMA
                    )

    workbooks_df = files_df.where(col("file_path").endswith(".xlsx")).select(
        "file_id", "file_path", "file_bytes"
    )
    normalized_headers = transform(
        "header", lambda header, index: normalize_header(header, index + 1)
    )
    duplicate_header_error = when(
        size(array_distinct("header")) < size("header"), "duplicate_headers"
    )
    return (
        ensure_min_partitions(workbooks_df)
        .mapInArrow(parse_workbooks, from_arrow_schema(_BLOCK_SCHEMA))
        .withColumn("header", normalized_headers)
        .withColumn("problem", coalesce("problem", duplicate_header_error))
    )


def get_rejected_workbooks(blocks: DataFrame) -> DataFrame:
    """Return one row per rejected workbook, with the reason in `problem`."""
    return blocks.where("problem IS NOT NULL AND first_row_no = 1").select(
        "file_id", "file_path", "problem"
    )


def explode_sheet_rows(blocks: DataFrame) -> DataFrame:
    """Explode blocks into data rows, including empty ones, with `row_no`, `cells` and the file's `header`."""
    return (
        blocks.where("problem IS NULL")
        .select(
            "file_id",
            "file_path",
            "header",
            "first_row_no",
            posexplode("rows").alias("index", "cells"),
        )
        .selectExpr(
            "file_id", "file_path", "first_row_no + index AS row_no", "header", "cells"
        )
    )


def explode_sheet_cells(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per data cell, with its column name, type and text."""
    return (
        explode_sheet_rows(blocks)
        .select(
            "file_id", "row_no", "header", posexplode("cells").alias("index", "cell")
        )
        .selectExpr(
            "file_id",
            "row_no",
            "index + 1 AS column_no",
            "header[index] AS column_name",
            "cell.*",
        )
    )


def named_cell(name: str) -> Column:
    """Look up a cell in `explode_sheet_rows` output by normalized header, returning null if the column is missing."""
    return get("cells", array_position("header", name).cast("int") - 1)
