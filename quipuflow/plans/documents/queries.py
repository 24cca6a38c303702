"""Report, document and vector queries over the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quipuflow.operators.answering import with_citations, embed_questions, retrieve
from quipuflow.plans.documents import jobs, reports, vectors
from quipuflow.plans.documents.reports import (
    HITS_PER_QUESTION,
    LIBRARY,
    NO_FILE_CONDITION,
    REPORTS,
)
from quipuflow.sources.pages import read_reports
from quipuflow.sources.tables import (
    DOCUMENTS,
    EMBEDDINGS,
    QUESTION_LIST,
    QUESTIONS,
    REPORT_FILES,
)
from quipuflow.staging import new_staging_path, materialize, limit_arrow_batch_size


def _load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reports(spark, REPORT_FILES.location(data_dir))


def _build_chunk_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    with limit_arrow_batch_size(spark):
        return materialize(
            reports.report_index(_load_reports(spark, data_dir)).select(
                *REPORTS.key, "page_no", "embedding"
            )
        )


def _load_embedded_questions(
    spark: SparkSession, data_dir: str, condition: str
) -> DataFrame:
    questions = (
        QUESTIONS.load(spark, data_dir)
        .where(condition)
        .select("question_id", "question", "report_id")
    )
    return embed_questions(QUESTIONS.once(questions))


def report_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of numbered report pages."""
    return jobs.ingest_pages(
        spark, REPORT_FILES.location(data_dir), new_staging_path(spark, "pages")
    )["pages"]


def report_word_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each report's cleaned text into 500-word chunks, preserving page numbers."""
    return reports.chunk_reports(_load_reports(spark, data_dir))


def report_table_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sector table rows extracted from the reports."""
    output_dir = new_staging_path(spark, "report-tables")
    return jobs.extract_report_tables(
        spark, REPORT_FILES.location(data_dir), output_dir
    )["table_lines"]


def report_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the search index for all reports."""
    outputs = jobs.build_report_index(
        spark, REPORT_FILES.location(data_dir), new_staging_path(spark, "report-index")
    )
    return outputs["index"].select(*REPORTS.key, "page_no", "chunk_text", "embedding")


def report_retrieval_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each question scoped to a report, retrieve the four most similar chunks from that report."""
    embedded_questions = _load_embedded_questions(
        spark, data_dir, "report_id IS NOT NULL"
    )
    return retrieve(
        embedded_questions,
        _build_chunk_embeddings(spark, data_dir),
        REPORTS,
        HITS_PER_QUESTION,
        "page_no",
    )


def report_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the reports, then answer report questions from the saved index with page citations."""
    output_dir = new_staging_path(spark, "report-answers")
    jobs.build_report_index(spark, REPORT_FILES.location(data_dir), output_dir)
    outputs = jobs.answer_report_questions(
        spark, QUESTIONS.location(data_dir), output_dir, output_dir
    )
    return with_citations(outputs["answers"], "cited_pages")


def library_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact top-4 chunk search across all reports for each question not scoped to a file."""
    embedded_questions = _load_embedded_questions(spark, data_dir, NO_FILE_CONDITION)
    return retrieve(
        embedded_questions,
        _build_chunk_embeddings(spark, data_dir),
        LIBRARY,
        HITS_PER_QUESTION,
        "page_no",
    )


def library_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `library_search` by scanning a small part of the index per question, at some cost in recall."""
    output_dir = new_staging_path(spark, "library-search")
    jobs.build_report_index(spark, REPORT_FILES.location(data_dir), output_dir)
    jobs.build_search_lists(spark, output_dir)
    return jobs.search_library(
        spark, QUESTIONS.location(data_dir), output_dir, output_dir
    )["hits"]


def vector_store_refresh(
    spark: SparkSession, data_dir: str, second_load_from: str = "2026-01-01"
) -> DataFrame:
    """Build a new vector store in two loads: reports received before `second_load_from`, then all reports."""
    all_reports = REPORT_FILES.load(spark, data_dir)
    store_path = new_staging_path(spark, "vector-store")
    initial_batch = all_reports.where(
        col("received_at") < lit(second_load_from).cast("timestamp_ntz")
    )
    for load_no, batch in enumerate([initial_batch, all_reports], start=1):
        vector_store = reports.extend_vector_store(
            reports.chunk_reports(REPORT_FILES.once_in_place(batch)),
            store_path,
            load_no,
        )
    return vector_store.drop("embedder")


def document_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an answer to each listed question, using its three most similar whole documents."""
    input_paths = QUESTION_LIST.location(data_dir), DOCUMENTS.location(data_dir)
    return jobs.answer_from_documents(
        spark, *input_paths, new_staging_path(spark, "document-answers")
    )["answers"].selectExpr(
        "question_id AS item_id",
        "hits.doc_id AS doc_ids",
        "hits.score AS scores",
        "context_text",
        "prompt",
        "answer",
    )


def embedding_cosine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored vector's cosine similarity to the first valid vector."""
    embeddings = EMBEDDINGS.load(spark, data_dir)
    return vectors.compute_cosine_scores(
        embeddings, vectors.get_first_valid_vector(embeddings)
    )


def embedding_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored vector's four nearest neighbours, excluding itself."""
    return vectors.find_nearest_vectors(EMBEDDINGS.load(spark, data_dir))


def model_reply_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse recorded model service responses into vectors, answers or classified errors."""
    return vectors.parse_replies(QUESTIONS.load(spark, data_dir))
