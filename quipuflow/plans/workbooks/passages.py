"""Chunk sheets and tables into text passages for retrieval."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quipuflow.operators.answering import CorpusConfig
from quipuflow.operators.chunking import (
    ROWS_PER_CHUNK,
    format_cells_as_text,
    row_chunks,
    format_row_as_text,
)
from quipuflow.operators.ordering import with_row_number

SHEETS = CorpusConfig(
    key=("file_id", "chunk_no"),
    scope="file_id",
    citation="concat(row_start, '-', row_end)",
    context_entry="[Rows %1$s]\n%2$s",
    quotation="%2$s (Rows %1$s)",
    instruction=(
        "Base your answer on the spreadsheet rows in the context and on nothing else. Cite the rows behind "
        "each statement. If they do not settle the question, say that you do not know."
    ),
)


def build_sheet_passages(
    rows: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Split each workbook's data rows into numbered text chunks of up to `rows_per_chunk` rows."""
    chunks = row_chunks(
        rows,
        ["file_id"],
        format_cells_as_text("header", "cells.cell_text"),
        rows_per_chunk,
    )
    return chunks.withColumn("chunk_no", col("chunk_no").cast("int"))


def build_table_passages(
    df: DataFrame, sort_key: str, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Split a table of any size, ordered by `sort_key`, into numbered text chunks of up to `rows_per_chunk` rows."""
    return row_chunks(
        with_row_number(df, [sort_key], "row_no"),
        [],
        format_row_as_text(df),
        rows_per_chunk,
    )
