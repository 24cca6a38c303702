"""Chunking, indexing, table extraction and vector storage for paginated reports."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, sha2

from quipuflow.operators.answering import CorpusConfig
from quipuflow.operators.chunking import (
    WORDS_PER_CHUNK,
    parse_aligned_table,
    word_chunks,
)
from quipuflow.operators.joins import lookup_join
from quipuflow.operators.language_models import TOKEN_COUNTS, Embedder, with_embeddings
from quipuflow.sources.pages import explode_pages, split_pages
from quipuflow.sources.sinks import read_or_empty
from quipuflow.staging import materialize_summary, ensure_min_partitions

HITS_PER_QUESTION = 4
REPORTS = CorpusConfig(
    key=("report_id", "chunk_no"),
    scope="report_id",
    citation="page_no",
    context_entry="[Page %1$s] %2$s",
    quotation="%2$s (Page %1$s)",
    instruction=(
        "Base your answer on the report excerpts in the context and on nothing else. Cite the page behind "
        "each statement. If the excerpts do not settle the question, say that you do not know."
    ),
)
LIBRARY = replace(REPORTS, scope=None)
NO_FILE_CONDITION = "report_id IS NULL AND file_id IS NULL"

# Markers for the first and last lines of a report's sector table, and the table's column names.
TABLE_START = "Puerto Zulén"
TABLE_END = "Total general"
TABLE_COLUMNS = ("sector", *(f"m{number}" for number in range(1, 10)))

STORE_SCHEMA = "text_hash string, chunk_text string, embedding array<double>, first_load int, embedder string"


def chunk_reports(
    reports: DataFrame, words_per_chunk: int = WORDS_PER_CHUNK
) -> DataFrame:
    """Split each report into cleaned text chunks with chunk and page numbers."""
    return word_chunks(
        ensure_min_partitions(reports),
        ["report_id"],
        split_pages("report_text"),
        words_per_chunk,
    )


def report_index(
    reports: DataFrame,
    words_per_chunk: int = WORDS_PER_CHUNK,
    embedder: Embedder = TOKEN_COUNTS,
) -> DataFrame:
    """Chunk the reports with `chunk_reports` and add an embedding to each chunk."""
    return with_embeddings(
        chunk_reports(reports, words_per_chunk), "chunk_text", embedder
    )


def report_tables(
    reports: DataFrame,
    start_marker: str = TABLE_START,
    end_marker: str = TABLE_END,
    columns: Sequence[str] = TABLE_COLUMNS,
) -> DataFrame:
    """Parse each page's space-aligned table, if present, into rows of string columns."""
    text = col("report_text")
    pages = explode_pages(
        reports.where(text.contains(start_marker) & text.contains(end_marker))
    )
    return parse_aligned_table(
        pages, ["report_id", "page_no"], "page_text", start_marker, end_marker, columns
    )


def _text_hash() -> Column:
    return sha2("chunk_text", 256).alias("text_hash")


def find_missing_chunks(store: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the keys of chunks whose text has no embedding in the vector store."""
    chunk_hashes = chunks.select(*REPORTS.key, _text_hash())
    missing_hashes = (
        chunk_hashes.select("text_hash")
        .distinct()
        .join(store, "text_hash", "left_anti")
    )
    return lookup_join(chunk_hashes, materialize_summary(missing_hashes), ["text_hash"])


def extend_vector_store(
    chunks: DataFrame, store_path: str, load_no: int, embedder: Embedder = TOKEN_COUNTS
) -> DataFrame:
    """Embed and append texts not yet stored for this embedder, then return all of its stored vectors.

    Texts that fail to embed are not written, so the next load retries them. The same applies to
    texts left unwritten by an interrupted load.
    """

    def read_store() -> DataFrame:
        return read_or_empty(chunks.sparkSession, store_path, STORE_SCHEMA).where(
            col("embedder") == embedder.name
        )

    distinct_texts = chunks.select(_text_hash(), "chunk_text").dropDuplicates(
        ["text_hash"]
    )
    new_texts = distinct_texts.join(
        read_store().select("text_hash"), "text_hash", "left_anti"
    )
    embedded = (
        with_embeddings(new_texts, "chunk_text", embedder)
        .where("embedding IS NOT NULL")
        .drop("embedding_error")
    )
    embedded.withColumn("first_load", lit(load_no)).write.mode("append").parquet(
        store_path
    )
    return read_store()
