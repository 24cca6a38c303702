"""Streaming report indexing. As with requests, IDs are deduplicated without a watermark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, expr
from pyspark.sql.streaming import StreamingQuery

from quipuflow.operators.chunking import WORDS_PER_CHUNK
from quipuflow.operators.language_models import TOKEN_COUNTS, Embedder
from quipuflow.plans.documents.reports import report_index
from quipuflow.sources.pages import split_pages
from quipuflow.sources.sinks import read_or_empty
from quipuflow.sources.tables import REPORT_FILES
from quipuflow.staging import new_staging_path
from quipuflow.streaming.control import Pace, start_foreach_batch, write_batch

MANIFEST_SCHEMA = "report_id bigint, page_count bigint, chunk_count bigint, word_count bigint, token_count bigint"


def _build_manifest(reports: DataFrame, index: DataFrame) -> DataFrame:
    page_counts = reports.select(
        "report_id",
        array_size(split_pages("report_text")).cast("bigint").alias("page_count"),
    )
    index_stats = index.groupBy("report_id").agg(
        count("*").alias("chunk_count"),
        F.sum("word_count").alias("word_count"),
        expr(
            "bigint(sum(aggregate(embedding, 0D, (total, entry) -> total + entry))) AS token_count"
        ),
    )
    return page_counts.join(index_stats, "report_id", "left").fillna(0)


def read_manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the per-report indexing statistics written by `index_reports`."""
    return read_or_empty(spark, f"{output_dir}/manifest", MANIFEST_SCHEMA).drop(
        "batch_id"
    )


def index_reports(
    spark: SparkSession,
    reports_path: str,
    output_dir: str,
    words_per_chunk: int = WORDS_PER_CHUNK,
    embedder: Embedder = TOKEN_COUNTS,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Write each new report's embedded chunks to `index` exactly once, and a summary row to `manifest`."""

    def process_batch(reports: DataFrame, batch_id: int) -> None:
        reports.persist()
        try:
            index = write_batch(
                report_index(reports, words_per_chunk, embedder),
                output_dir,
                "index",
                batch_id,
            )
            write_batch(
                _build_manifest(reports, index), output_dir, "manifest", batch_id
            )
        finally:
            reports.unpersist()

    report_stream = REPORT_FILES.stream(
        spark, reports_path, pace.files_per_batch
    ).select("report_id", "report_text")
    return start_foreach_batch(
        REPORT_FILES.once(report_stream), process_batch, output_dir, pace
    )


def report_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the entire report table as a stream and return the manifest."""
    output_dir = new_staging_path(spark, "report-stream")
    index_reports(spark, REPORT_FILES.location(data_dir), output_dir).awaitTermination()
    return read_manifest(spark, output_dir)
