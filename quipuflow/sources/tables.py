"""The standard input tables, their declared schemas, and batch and streaming readers for them."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    expr,
    floor,
    pmod,
    xxhash64,
)

# Duplicate keys are tracked in a bitmap of at most this many bits (32 MB), split into 4 kB buckets.
_KEY_BITS = 2**28
_PIECE_BITS = 2**15


@dataclass(frozen=True)
class Table:
    """A Parquet table definition. A feed may deliver a row more than once; `key` identifies duplicates."""

    name: str
    schema: str
    key: tuple[str, ...]

    def location(self, data_dir: str) -> str:
        """Return the table's standard path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from the Parquet file or directory at `path`."""
        return spark.read.schema(self.schema).parquet(path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its standard path under `data_dir`."""
        return self.read(spark, self.location(data_dir))

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table at `path` as a file stream."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source treats a plain path as a directory, but a glob can also match a single file.
        parent, slash, name = path.rstrip("/").rpartition("/")
        return reader.parquet(
            f"{parent}{slash}{{{name}}}" if name.endswith(".parquet") else path
        )

    def once(self, rows: DataFrame) -> DataFrame:
        """Deduplicate `rows` on the table's key."""
        key = list(self.key)
        return (
            _deduplicate_within_batches(rows, key) if rows.isStreaming else rows
        ).dropDuplicates(key)

    def once_in_place(self, rows: DataFrame) -> DataFrame:
        """Deduplicate wide rows with few duplicates, shuffling only the candidate duplicates.

        Candidates are found from the key columns alone, then deduplicated on all columns. A key whose hash
        collides with a duplicate key in the bitmap is a false positive and is shuffled unnecessarily.
        """
        bit_index = pmod(xxhash64(*self.key), _KEY_BITS)
        position_columns = {
            "_piece": floor(bit_index / _PIECE_BITS),
            "_bit": bit_index % _PIECE_BITS,
        }
        duplicate_keys_df = (
            rows.groupBy(*self.key)
            .count()
            .where("count > 1")
            .withColumns(position_columns)
        )
        bitmap_df = duplicate_keys_df.groupBy("_piece").agg(
            bitmap_construct_agg("_bit").alias("_marks")
        )
        joined_df = rows.withColumns(position_columns).join(
            broadcast(bitmap_df), "_piece", "left"
        )
        byte_expr = "int(conv(hex(substring(_marks, int(_bit div 8) + 1, 1)), 16, 10))"
        is_candidate = expr(f"bit_get({byte_expr}, int(_bit % 8)) <=> 1")
        deduplicated_df = joined_df.where(is_candidate).select(rows.columns).distinct()
        return (
            joined_df.where(~is_candidate).select(rows.columns).union(deduplicated_df)
        )


def _deduplicate_within_batches(rows: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate within each Arrow batch, so a stream does not shuffle every duplicate of a key to one task."""

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = (
                pa.table(batch)
                .select(key)
                .append_column("row", [np.arange(len(batch))])
            )
            yield batch.take(
                indexed_keys.group_by(key)
                .aggregate([("row", "min")])["row_min"]
                .to_numpy()
            )

    return rows.mapInArrow(keep_first_per_key, rows.schema)


QUOTE_REQUESTS = Table(
    "quote_requests",
    "quote_id bigint, requested_at timestamp_ntz, client string, start_date date, interval_km string, "
    "cycle_cost string, usd_pct string, uf_pct string, usd_weight_pct double, monthly_km string, "
    "term_months string, axles string, zone_name string, operation_type string",
    ("quote_id",),
)
RATE_FACTORS = Table(
    "rate_factors",
    "factor_version int, dimension_name string, factor_key string, factor double",
    ("factor_version", "dimension_name", "factor_key"),
)
CUSTOMER_REVENUE = Table(
    "customer_revenue",
    "row_id bigint, customer_id string, key_id string, vehicle_revenue double, workshop_revenue double",
    ("row_id",),
)
CUSTOMER_PURCHASES = Table(
    "customer_purchases",
    "row_id bigint, customer_id string, customer_type string, zone_name string, purchase_count string, "
    "total_amount string, last_purchase string",
    ("row_id",),
)
TENDERS = Table(
    "tenders",
    "tender_id bigint, supplier_code string, awarded_on date, amount double, bidders int, "
    "process_days int, supplier_size string, modality string",
    ("tender_id",),
)
FIRMS = Table(
    "firms",
    "firm_id bigint, sector string, beta double, leverage double, sales_volatility double, "
    "liquidity double, roe double",
    ("firm_id",),
)
ASSET_RETURNS = Table(
    "asset_returns",
    "firm_id bigint, trade_date date, close_price double, ri double, mkt double, smb double, hml double",
    ("firm_id", "trade_date"),
)
PRICE_WINDOWS = Table(
    "price_windows",
    "window_id bigint, prices array<double>, trend_label int",
    ("window_id",),
)
DECISION_LOG = Table(
    "decision_log",
    "run_id bigint, step bigint, kind string, choice int, reward double, price double, outcome int, "
    "logged_at timestamp_ntz",
    ("run_id", "step"),
)
REPORT_FILES = Table(
    "report_files",
    "report_id bigint, file_path string, received_at timestamp_ntz, report_text string",
    ("report_id",),
)
SHEET_FILES = Table(
    "sheet_files",
    "file_id bigint, file_path string, received_at timestamp_ntz, file_bytes binary",
    ("file_id",),
)
QUESTIONS = Table(
    "questions",
    "question_id bigint, asked_at timestamp_ntz, report_id bigint, file_id bigint, question string, "
    "reply_kind string, http_status int, reply_body string",
    ("question_id",),
)
DOCUMENTS = Table("documents", "doc_id bigint, text string", ("doc_id",))
QUESTION_LIST = Table("benchmark", "item_id bigint, text string", ("item_id",))
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>", ("vec_id",))
