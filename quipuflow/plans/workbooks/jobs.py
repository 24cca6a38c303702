"""Job entry points for uploaded files. Set `from_folder` to read uploads from a folder instead of a table.

Sheets are selected by name or by 1-based index.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from quipuflow.operators.chunking import ROWS_PER_CHUNK
from quipuflow.operators.language_models import (
    TOKEN_COUNTS,
    Embedder,
    Generator,
    with_embeddings,
)
from quipuflow.plans.documents.jobs import answer_from_index
from quipuflow.plans.documents.reports import HITS_PER_QUESTION
from quipuflow.plans.workbooks.operations import (
    PLAN_SHEET,
    WORKSHOP_SCHEMA,
    join_workshops,
)
from quipuflow.plans.workbooks.passages import SHEETS, build_sheet_passages
from quipuflow.sources.csv_files import (
    parse_csv_records,
    find_empty_uploads,
    malformed_records,
    cast_records,
)
from quipuflow.sources.files import read_uploads
from quipuflow.sources.sinks import write_table, write_tables
from quipuflow.sources.workbooks import (
    get_rejected_workbooks,
    extract_sheet_blocks,
    explode_sheet_cells,
    explode_sheet_rows,
)
from quipuflow.staging import run_concurrently, materialize


def _load_sheet_blocks(
    spark: SparkSession, path: str, sheet: str | int, from_folder: bool
) -> DataFrame:
    return materialize(
        extract_sheet_blocks(read_uploads(spark, path, from_folder), sheet)
    )


def ingest_workbooks(
    spark: SparkSession,
    uploads_path: str,
    output_dir: str,
    sheet: str | int = PLAN_SHEET,
    from_folder: bool = False,
) -> dict[str, DataFrame]:
    """Write one sheet of each workbook to `cells`, and rejected workbooks to `rejected_files` with a reason."""
    blocks = _load_sheet_blocks(spark, uploads_path, sheet, from_folder)
    return write_tables(
        spark,
        output_dir,
        cells=explode_sheet_cells(blocks),
        rejected_files=get_rejected_workbooks(blocks),
    )


def ingest_csv_files(
    spark: SparkSession,
    uploads_path: str,
    output_dir: str,
    schema: str = WORKSHOP_SCHEMA,
    from_folder: bool = False,
) -> dict[str, DataFrame]:
    """Parse all CSV files with `schema`, write the `records` table and quarantine `malformed_records`."""
    records = materialize(
        parse_csv_records(read_uploads(spark, uploads_path, from_folder))
    )
    return write_tables(
        spark,
        output_dir,
        records=cast_records(records, schema),
        malformed_records=malformed_records(records, schema),
    )


def join_plans_to_workshops(
    spark: SparkSession,
    workbooks_path: str,
    csv_path: str,
    output_dir: str,
    sheet: str | int = PLAN_SHEET,
    from_folder: bool = False,
) -> dict[str, DataFrame]:
    """Write `plan_rows` joined to workshops, the CSV ingestion tables, and `rejected_files` for both file types."""
    blocks, csv_outputs = run_concurrently(
        spark,
        lambda: _load_sheet_blocks(spark, workbooks_path, sheet, from_folder),
        lambda: ingest_csv_files(spark, csv_path, output_dir, from_folder=from_folder),
    )
    return csv_outputs | write_tables(
        spark,
        output_dir,
        plan_rows=lambda: join_workshops(
            explode_sheet_rows(blocks), csv_outputs["records"]
        ),
        rejected_files=get_rejected_workbooks(blocks).union(
            find_empty_uploads(read_uploads(spark, csv_path, from_folder))
        ),
    )


def build_sheet_index(
    spark: SparkSession,
    uploads_path: str,
    output_dir: str,
    sheet: str | int = PLAN_SHEET,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    embedder: Embedder = TOKEN_COUNTS,
    from_folder: bool = False,
) -> dict[str, DataFrame]:
    """Chunk and embed one sheet of each workbook, then write the search `index`, `counts` and `rejected_files`."""
    blocks = _load_sheet_blocks(spark, uploads_path, sheet, from_folder)
    index = with_embeddings(
        build_sheet_passages(explode_sheet_rows(blocks), rows_per_chunk),
        "chunk_text",
        embedder,
    )
    outputs = write_tables(
        spark, output_dir, index=index, rejected_files=get_rejected_workbooks(blocks)
    )
    counts = outputs["index"].agg(
        expr("coalesce(sum(row_end - row_start + 1), 0) AS data_rows"),
        count("*").alias("chunks"),
        count("embedding_error").alias("failed_chunks"),
    )
    return outputs | {"counts": write_table(counts, output_dir, "counts")}


def answer_sheet_questions(
    spark: SparkSession,
    questions_path: str,
    index_dir: str,
    output_dir: str,
    hits: int = HITS_PER_QUESTION,
    embedder: Embedder = TOKEN_COUNTS,
    generator: Generator | None = None,
) -> dict[str, DataFrame]:
    """Answer workbook questions and write the `answers` with their search hits.

    `embedder` must match the one used to build the index.
    """
    answers = answer_from_index(
        spark, questions_path, index_dir, SHEETS, hits, embedder, generator
    )
    return write_tables(spark, output_dir, answers=answers)
