"""Similarity search over externally generated dense vectors and parsing of raw model API responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, size, when

from quipuflow.functions import replies
from quipuflow.functions.vectors import cosine, is_valid_vector
from quipuflow.operators.similarity import find_top_k_matches
from quipuflow.sources.tables import QUESTIONS
from quipuflow.staging import settings, ensure_min_partitions, stage

MIN_ERROR_STATUS = 400


def get_first_valid_vector(store: DataFrame) -> list[float]:
    """Return the valid vector with the lowest `vec_id`, or an empty list if there is none."""
    first_row = store.where(is_valid_vector(col("embedding"))).orderBy("vec_id").first()
    return first_row.embedding if first_row else []


def compute_cosine_scores(store: DataFrame, query: list[float]) -> DataFrame:
    """Return each vector's cosine similarity to `query`, or an `error` if they cannot be compared."""
    vector = col("embedding")
    error = when(~is_valid_vector(vector), "unusable").when(
        size(vector) != len(query), "length_mismatch"
    )
    score = when(isnull("error"), cosine(vector, lit(query).cast("array<double>")))
    return store.withColumn("error", error).select(
        "vec_id", score.alias("score"), "error"
    )


def find_nearest_vectors(store: DataFrame, k: int = 4) -> DataFrame:
    """Find each valid vector's `k` nearest neighbours of the same dimension, excluding itself."""
    valid_vectors = store.where(is_valid_vector(col("embedding")))
    candidates = ensure_min_partitions(valid_vectors).withColumnRenamed(
        "vec_id", "hit_id"
    )
    return find_top_k_matches(
        valid_vectors,
        candidates,
        "vec_id",
        ["hit_id"],
        k,
        size("embedding"),
        skip_self=True,
    )


def parse_replies(questions: DataFrame) -> DataFrame:
    """Parse each recorded model response into a `status`, an embedding or text on success, and any error message."""
    with settings(questions.sparkSession, replies.ALLOW_DUPLICATE_KEYS_CONF):
        return stage(_classify_replies(questions))


def _classify_replies(questions: DataFrame) -> DataFrame:
    body = col("body")
    calls = QUESTIONS.once(questions.where(col("reply_kind").isin("embedding", "chat")))
    parsed_replies = calls.withColumn(
        "body", replies.parse_json_object(col("reply_body"))
    ).withColumns(
        {
            "embedding": when(
                col("reply_kind") == "embedding",
                replies.get_json_number_array(body, replies.EMBEDDING_PATH),
            ),
            "reply_text": when(
                col("reply_kind") == "chat",
                replies.get_json_string(body, replies.ANSWER_PATH),
            ),
        }
    )
    status = (
        when(
            isnull("http_status") | (col("http_status") >= MIN_ERROR_STATUS),
            "http_error",
        )
        .when(body.isNull(), "bad_json")
        .when(replies.has_value(body, replies.ERROR_PATH), "api_error")
        .when(isnull("embedding") & isnull("reply_text"), "bad_format")
        .otherwise("ok")
    )
    return parsed_replies.withColumn("status", status).select(
        "question_id",
        "status",
        expr("if(status = 'ok', embedding, NULL) AS embedding"),
        expr("if(status = 'ok', reply_text, NULL) AS reply_text"),
        replies.get_json_string(body, replies.ERROR_MESSAGE_PATH).alias(
            "error_message"
        ),
    )
