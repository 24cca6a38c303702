"""Job entry points for reports and documents. Set `from_folder` to read reports from a directory of text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from quipuflow.operators.answering import (
    CorpusConfig,
    answer_questions,
    embed_questions,
    retrieve,
    with_unsearched_passages,
)
from quipuflow.operators.approximate_search import InvertedFile
from quipuflow.operators.chunking import WORDS_PER_CHUNK
from quipuflow.operators.language_models import (
    TOKEN_COUNTS,
    Embedder,
    Generator,
    with_embeddings,
)
from quipuflow.operators.splits import DEFAULT_SEED
from quipuflow.plans.documents import reports
from quipuflow.sources.files import read_folder
from quipuflow.sources.pages import (
    Extractor,
    extract_reports,
    explode_pages,
    read_reports,
)
from quipuflow.sources.sinks import write_table, write_tables
from quipuflow.sources.tables import DOCUMENTS, QUESTION_LIST, QUESTIONS
from quipuflow.staging import materialize, limit_arrow_batch_size, ensure_min_partitions

DOCUMENTS_PER_QUESTION = 3
WHOLE_DOCUMENTS = CorpusConfig(
    key=("doc_id",),
    scope=None,
    citation="doc_id",
    context_entry="%2$s",
    quotation="%2$s",
    instruction=(
        "Base your answer on the documents in the context and on nothing else. If they do not settle the "
        "question, say that you do not know."
    ),
)


def ingest_pages(
    spark: SparkSession, reports_path: str, output_dir: str, from_folder: bool = False
) -> dict[str, DataFrame]:
    """Split reports into numbered pages and write the `pages` table."""
    return write_tables(
        spark,
        output_dir,
        pages=explode_pages(read_reports(spark, reports_path, from_folder)),
    )


def ingest_pdfs(
    spark: SparkSession, pdf_folder: str, output_dir: str, extractor: Extractor
) -> dict[str, DataFrame]:
    """Parse PDFs with `extractor`; write the text to `reports` and `pages`, and failures to `rejected`."""
    extracted = materialize(
        extract_reports(read_folder(spark, pdf_folder, "*.[pP][dD][fF]"), extractor)
    )
    valid_reports = extracted.where("problem IS NULL").drop("problem")
    rejected = extracted.where("problem IS NOT NULL").drop("report_text")
    return write_tables(
        spark,
        output_dir,
        reports=valid_reports,
        pages=explode_pages(valid_reports),
        rejected=rejected,
    )


def extract_report_tables(
    spark: SparkSession,
    reports_path: str,
    output_dir: str,
    start_marker: str = reports.TABLE_START,
    end_marker: str = reports.TABLE_END,
    columns: Sequence[str] = reports.TABLE_COLUMNS,
    from_folder: bool = False,
) -> dict[str, DataFrame]:
    """Extract table rows between the start and end markers on report pages and write `table_lines`."""
    lines = reports.report_tables(
        read_reports(spark, reports_path, from_folder),
        start_marker,
        end_marker,
        columns,
    )
    return write_tables(spark, output_dir, table_lines=lines)


def build_report_index(
    spark: SparkSession,
    reports_path: str,
    output_dir: str,
    words_per_chunk: int = WORDS_PER_CHUNK,
    embedder: Embedder = TOKEN_COUNTS,
    from_folder: bool = False,
) -> dict[str, DataFrame]:
    """Chunk and embed reports, then write the search `index` and `counts` of total and failed chunks."""
    chunks = reports.report_index(
        read_reports(spark, reports_path, from_folder), words_per_chunk, embedder
    )
    with limit_arrow_batch_size(spark):
        index = write_table(chunks, output_dir, "index")
    counts = index.agg(
        count("*").alias("chunks"), count("embedding_error").alias("failed_chunks")
    )
    return {"index": index, "counts": write_table(counts, output_dir, "counts")}


def refresh_vector_store(
    spark: SparkSession,
    reports_path: str,
    output_dir: str,
    load_no: int,
    embedder: Embedder = TOKEN_COUNTS,
    from_folder: bool = False,
) -> dict[str, DataFrame]:
    """Incrementally add embeddings for new chunk texts to `vectors` and write `failed_chunks`."""
    chunks = reports.chunk_reports(read_reports(spark, reports_path, from_folder))
    vector_store = reports.extend_vector_store(
        chunks, f"{output_dir}/vectors", load_no, embedder
    )
    failed_chunks = write_table(
        reports.find_missing_chunks(vector_store, chunks), output_dir, "failed_chunks"
    )
    return {"vectors": vector_store, "failed_chunks": failed_chunks}


def _read_index(spark: SparkSession, index_dir: str, embedder: Embedder) -> DataFrame:
    index = spark.read.parquet(f"{index_dir}/index")
    if (
        sample := index.select("embedder").first()
    ) and sample.embedder != embedder.name:
        raise ValueError(
            f"The index in {index_dir} was built with {sample.embedder}, not {embedder.name}."
        )
    return index


def build_search_lists(
    spark: SparkSession, output_dir: str, seed: int = DEFAULT_SEED
) -> dict[str, DataFrame]:
    """Write the IVF `list_centres` and `lists` for approximate search over the report index in `output_dir`."""
    with limit_arrow_batch_size(spark):
        ivf_index = InvertedFile.build(
            spark.read.parquet(f"{output_dir}/index"), reports.REPORTS.key, seed
        )
    return write_tables(
        spark, output_dir, list_centres=ivf_index.centres, lists=ivf_index.lists
    )


def search_library(
    spark: SparkSession,
    questions_path: str,
    index_dir: str,
    output_dir: str,
    hits: int = reports.HITS_PER_QUESTION,
    embedder: Embedder = TOKEN_COUNTS,
    recall: float = 0.95,
) -> dict[str, DataFrame]:
    """Search the saved IVF index of all reports for questions not scoped to a file; write approximate `hits`."""
    _read_index(spark, index_dir, embedder)
    ivf_index = InvertedFile(
        *(
            spark.read.parquet(f"{index_dir}/{name}")
            for name in ("list_centres", "lists")
        )
    )
    questions = (
        QUESTIONS.read(spark, questions_path)
        .where(reports.NO_FILE_CONDITION)
        .select("question_id", "question")
    )
    with limit_arrow_batch_size(spark):
        search_results = ivf_index.search(
            embed_questions(QUESTIONS.once(questions), embedder),
            "question_id",
            hits,
            recall,
        )
        return write_tables(spark, output_dir, hits=search_results)


def answer_from_index(
    spark: SparkSession,
    questions_path: str,
    index_dir: str,
    corpus: CorpusConfig,
    hits: int,
    embedder: Embedder,
    generator: Generator | None,
) -> DataFrame:
    """Answer questions scoped to a file in `corpus` using the index in `index_dir`."""
    index = _read_index(spark, index_dir, embedder)
    questions = QUESTIONS.read(spark, questions_path).select(
        "question_id", "question", corpus.scope
    )
    embedded_questions = embed_questions(
        QUESTIONS.once(questions.dropna(subset=corpus.scope)), embedder
    )
    search_results = retrieve(embedded_questions, index, corpus, hits)
    return answer_questions(
        with_unsearched_passages(embedded_questions, index, corpus),
        search_results,
        index,
        corpus,
        generator,
    )


def answer_report_questions(
    spark: SparkSession,
    questions_path: str,
    index_dir: str,
    output_dir: str,
    hits: int = reports.HITS_PER_QUESTION,
    embedder: Embedder = TOKEN_COUNTS,
    generator: Generator | None = None,
) -> dict[str, DataFrame]:
    """Write `answers` to report questions with their hits. `embedder` must match the one used to build the index."""
    answers = answer_from_index(
        spark, questions_path, index_dir, reports.REPORTS, hits, embedder, generator
    )
    return write_tables(spark, output_dir, answers=answers)


def answer_from_documents(
    spark: SparkSession,
    question_list_path: str,
    documents_path: str,
    output_dir: str,
    hits: int = DOCUMENTS_PER_QUESTION,
    embedder: Embedder = TOKEN_COUNTS,
    generator: Generator | None = None,
) -> dict[str, DataFrame]:
    """Embed whole documents and answer each question from the most similar ones; write `vectors` and `answers`."""
    documents = (
        DOCUMENTS.read(spark, documents_path).dropna().toDF("doc_id", "chunk_text")
    )
    index = with_embeddings(ensure_min_partitions(documents), "chunk_text", embedder)
    vectors = write_table(index.drop("chunk_text"), output_dir, "vectors")
    embedded_questions = embed_questions(
        QUESTION_LIST.read(spark, question_list_path).toDF("question_id", "question"),
        embedder,
    )
    search_results = retrieve(embedded_questions, vectors, WHOLE_DOCUMENTS, hits)
    questions = with_unsearched_passages(embedded_questions, vectors, WHOLE_DOCUMENTS)
    answers = answer_questions(
        questions, search_results, documents, WHOLE_DOCUMENTS, generator
    )
    return {"vectors": vectors, "answers": write_table(answers, output_dir, "answers")}
