"""End-to-end question answering over reports and workbooks using caller-supplied hosted models."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, lit

from quipuflow.operators.language_models import MODEL_ERROR, Embedder, Generator
from quipuflow.plans.documents.jobs import answer_report_questions, build_report_index
from quipuflow.plans.documents.reports import HITS_PER_QUESTION
from quipuflow.plans.workbooks.jobs import answer_sheet_questions, build_sheet_index
from quipuflow.sources.sinks import write_tables
from quipuflow.staging import run_concurrently


def answer_with_hosted_models(
    spark: SparkSession,
    questions_path: str,
    reports_path: str,
    uploads_path: str,
    output_dir: str,
    embedder: Embedder,
    generator: Generator,
    hits: int = HITS_PER_QUESTION,
) -> dict[str, DataFrame]:
    """Index reports and workbooks, answer questions about them, and write `answers` and `failed_calls`.

    Each failed model call records its `subject` (report or workbook), the call type, and either
    the file ID and chunk number or the question ID.
    """

    def run_pipeline(
        subject: str,
        input_path: str,
        file_key: str,
        index_fn: Callable,
        answer_fn: Callable,
    ) -> tuple[DataFrame, ...]:
        subject_dir = f"{output_dir}/{subject}"
        index = index_fn(spark, input_path, subject_dir, embedder=embedder)["index"]
        answers = answer_fn(
            spark, questions_path, subject_dir, subject_dir, hits, embedder, generator
        )["answers"]
        chunk_errors = index.where("embedding_error IS NOT NULL").selectExpr(
            "'embed_chunk' AS call",
            f"{file_key} AS file_id",
            "chunk_no",
            "embedding_error AS error",
        )
        question_errors = answers.where(
            col("error").startswith(MODEL_ERROR)
        ).selectExpr(
            "if(size(hits) = 0, 'embed_question', 'generate') AS call",
            "question_id",
            "error",
        )
        subject_column = lit(subject).alias("subject")
        citations = (
            array_distinct("hits.citation").cast("array<string>").alias("citations")
        )
        return (
            answers.select(
                "question_id",
                subject_column,
                citations,
                "answer",
                "error",
                "unsearched_passages",
            ),
            chunk_errors.unionByName(question_errors, allowMissingColumns=True).select(
                subject_column, "*"
            ),
        )

    results = run_concurrently(
        spark,
        lambda: run_pipeline(
            "report",
            reports_path,
            "report_id",
            build_report_index,
            answer_report_questions,
        ),
        lambda: run_pipeline(
            "workbook",
            uploads_path,
            "file_id",
            build_sheet_index,
            answer_sheet_questions,
        ),
    )
    answers, failed_calls = (
        reduce(DataFrame.union, tables) for tables in zip(*results)
    )
    return write_tables(spark, output_dir, answers=answers, failed_calls=failed_calls)
