"""Workbook, CSV and table chunking queries over the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quipuflow.operators.answering import with_citations
from quipuflow.plans.workbooks import jobs, operations, passages
from quipuflow.sources.tables import QUESTIONS, SHEET_FILES, TENDERS
from quipuflow.sources.workbooks import extract_sheet_blocks, explode_sheet_rows
from quipuflow.staging import new_staging_path


def workbook_cell_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded operations plans and return their cells."""
    return jobs.ingest_workbooks(
        spark, SHEET_FILES.location(data_dir), new_staging_path(spark, "cells")
    )["cells"]


def workshop_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded workshop directory CSV files and return their typed records."""
    return jobs.ingest_csv_files(
        spark, SHEET_FILES.location(data_dir), new_staging_path(spark, "workshops")
    )["records"]


def plan_workshop_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the join job and return the plan rows enriched with workshop details."""
    uploads_path = SHEET_FILES.location(data_dir)
    return jobs.join_plans_to_workshops(
        spark, uploads_path, uploads_path, new_staging_path(spark, "plans")
    )["plan_rows"]


def plan_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the mean and median unit value per category across all operations plans."""
    blocks = extract_sheet_blocks(
        SHEET_FILES.load(spark, data_dir), operations.PLAN_SHEET
    )
    return operations.summarize_categories(explode_sheet_rows(blocks))


def sheet_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the search index for all operations plans."""
    outputs = jobs.build_sheet_index(
        spark, SHEET_FILES.location(data_dir), new_staging_path(spark, "sheet-index")
    )
    return outputs["index"].drop("embedding_error", "embedder")


def sheet_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the workbooks, then answer each workbook question from the saved index, with row citations."""
    staging_dir = new_staging_path(spark, "sheet-answers")
    jobs.build_sheet_index(spark, SHEET_FILES.location(data_dir), staging_dir)
    outputs = jobs.answer_sheet_questions(
        spark, QUESTIONS.location(data_dir), staging_dir, staging_dir
    )
    return with_citations(outputs["answers"], "cited_rows")


def tender_row_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk the full tenders table into text passages of up to 40 rows."""
    return passages.build_table_passages(TENDERS.load(spark, data_dir), "tender_id")
