"""Chunking of text and tables for retrieval, and table extraction from text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    lit,
    posexplode,
    split,
    struct,
    transform,
    zip_with,
)

from quipuflow.functions.aggregates import collect_in_order
from quipuflow.functions.display import MISSING_TEXT, format_scalar
from quipuflow.functions.text import clean_text, word_count, split_into_word_chunks

WORDS_PER_CHUNK = 500
ROWS_PER_CHUNK = 40
FIELD_SEPARATOR = " | "
COLUMN_GAP = " {2,}"


def word_chunks(
    df: DataFrame,
    keep_cols: Sequence[str],
    pages: Column,
    chunk_size: int = WORDS_PER_CHUNK,
) -> DataFrame:
    """Clean each page and split it into chunks of up to `chunk_size` words, numbered consecutively per document.

    Chunks never span pages. They are numbered within the document's row, so no shuffle is needed.
    """

    def chunk_page(page: Column, index: Column) -> Column:
        chunks = split_into_word_chunks(clean_text(page), chunk_size)
        return transform(
            chunks,
            lambda chunk: struct((index + 1).alias("page_no"), chunk.alias("text")),
        )

    exploded = df.select(
        *keep_cols,
        posexplode(flatten(transform(pages, chunk_page))).alias("index", "chunk"),
    )
    return exploded.select(
        *keep_cols,
        expr("index + 1 AS chunk_no"),
        "chunk.page_no",
        word_count(col("chunk.text")).alias("word_count"),
        col("chunk.text").alias("chunk_text"),
    )


def format_cells_as_text(names: Column | str, texts: Column | str) -> Column:
    """Format two parallel arrays as `name=text | name=text`, using `NA` for null texts."""
    pairs = zip_with(
        names,
        texts,
        lambda name, text: concat_ws("=", name, coalesce(text, lit(MISSING_TEXT))),
    )
    return array_join(pairs, FIELD_SEPARATOR)


def format_row_as_text(df: DataFrame) -> Column:
    """Format all columns of a typed DataFrame as `name=value | name=value`."""
    pairs = (
        concat(lit(f"{field.name}="), format_scalar(col(field.name), field.dataType))
        for field in df.schema
    )
    return concat_ws(FIELD_SEPARATOR, *pairs)


def row_chunks(
    df: DataFrame,
    keys: Sequence[str],
    row_text: Column,
    chunk_size: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Concatenate each group's rows, ordered by `row_no`, into chunks of `chunk_size` rows with a row range header."""
    return (
        df.select(*keys, "row_no", row_text.alias("sentence"))
        .groupBy(*keys, expr(f"(row_no - 1) div {chunk_size} + 1 AS chunk_no"))
        .agg(
            F.min("row_no").alias("row_start"),
            F.max("row_no").alias("row_end"),
            array_join(collect_in_order(col("sentence"), "row_no"), "\n").alias(
                "chunk_text"
            ),
        )
        .withColumn(
            "chunk_text",
            expr(r"concat('Rows ', row_start, '-', row_end, ':\n', chunk_text)"),
        )
    )


def parse_aligned_table(
    df: DataFrame,
    keep_cols: Sequence[str],
    text_col: str,
    start_marker: str,
    end_marker: str,
    columns: Sequence[str],
) -> DataFrame:
    """Parse each page's lines into `columns`, from the first `start_marker` to the first `end_marker`, inclusive.

    Columns are delimited by two or more spaces. Missing fields are empty and extra fields stay in the last column.
    Pages with missing or out-of-order markers produce no rows.
    """

    def find_marker_line(marker: str) -> Column:
        return array_position(
            transform("lines", lambda line: line.contains(marker)), True
        ).cast("int")

    lines = transform(split(text_col, "\n"), lambda line: btrim(line, lit(" \t\r")))
    return (
        df.where(
            col(text_col).contains(start_marker) & col(text_col).contains(end_marker)
        )
        .select(*keep_cols, lines.alias("lines"))
        .withColumns(
            {
                "first": find_marker_line(start_marker),
                "last": find_marker_line(end_marker),
            }
        )
        .selectExpr(
            *keep_cols,
            "posexplode(if(first BETWEEN 1 AND last, slice(lines, first, last - first + 1), NULL))",
        )
        .withColumn("cells", split("col", COLUMN_GAP, len(columns)))
        .select(
            *keep_cols,
            expr("pos + 1 AS line_no"),
            *(
                coalesce(get("cells", index), lit("")).alias(name)
                for index, name in enumerate(columns)
            ),
        )
    )
