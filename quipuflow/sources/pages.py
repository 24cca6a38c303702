"""Read paged documents from a table, text files or PDF files, as text with pages delimited by form feeds."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, posexplode, split

from quipuflow.sources.files import read_folder, decode_utf8
from quipuflow.sources.tables import REPORT_FILES

PAGE_BREAK = "\f"

# Takes a PDF file's bytes and returns the text of each page.
Extractor = Callable[[bytes], Sequence[str]]


def read_reports(
    spark: SparkSession, path: str, from_folder: bool = False
) -> DataFrame:
    """Read reports from the Parquet feed (deduplicated) or from a folder of UTF-8 text files."""
    if not from_folder:
        return REPORT_FILES.once_in_place(REPORT_FILES.read(spark, path))
    return read_folder(spark, path).select(
        col("file_id").alias("report_id"),
        "file_path",
        "received_at",
        decode_utf8("file_bytes").alias("report_text"),
    )


def extract_reports(files: DataFrame, extractor: Extractor) -> DataFrame:
    """Extract report text from PDF files. On failure, `report_text` is null and `problem` holds the error."""
    result_type = pa.struct({"report_text": pa.string(), "problem": pa.string()})

    def extract_text(content: bytes | None) -> tuple[bytes | None, str | None]:
        if content is None:
            return None, "no_content"
        try:
            pages = [page.replace(PAGE_BREAK, "\n") for page in extractor(content)]
        except Exception as error:
            return None, f"unreadable: {error!r}"
        return (
            (PAGE_BREAK.join(pages).encode(errors="replace"), None)
            if pages
            else (None, "no_pages")
        )

    @arrow_udf("report_text string, problem string")
    def extract(contents: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text(content.as_py()) for content in contents], result_type
        )

    extracted = files.withColumn("outcome", extract.asNondeterministic()("file_bytes"))
    return extracted.selectExpr(
        "file_id AS report_id", "file_path", "received_at", "outcome.*"
    )


def split_pages(text: Column | str) -> Column:
    """Split text into an array of pages, keeping empty pages."""
    return split(text, PAGE_BREAK)


def explode_pages(reports: DataFrame) -> DataFrame:
    """Explode reports into one row per page, with a 1-based `page_no` and the unmodified `page_text`."""
    pages = reports.select(
        "report_id",
        "file_path",
        posexplode(split_pages("report_text")).alias("index", "page_text"),
    )
    return pages.selectExpr(
        "report_id", "index + 1 AS page_no", "file_path", "page_text"
    )
