"""Embedding and text generation in Spark tasks. Model errors are recorded per row and do not fail the job."""

import hashlib
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

from quipuflow.functions.vectors import from_matrix

# Concurrency limit per Spark task.
MAX_CONCURRENT_CALLS = 4
MODEL_ERROR = "model_error"

TOKEN_HASH_BUCKETS = 256
_TOKEN_SEPARATOR_PATTERN = r"[^\p{L}\p{Nd}]+"
# Token counting uses about twenty times as much memory as the input text.
_CHARS_PER_BATCH = 2**20

# Takes a prompt and returns the model's response.
Generator = Callable[[str], str]


@dataclass(frozen=True)
class Embedder:
    """An embedding function for up to `batch_size` texts per call, and the name its vectors are stored under."""

    name: str
    embed: Callable[[list[str]], Sequence[Sequence[float]]]
    dimensions: int
    batch_size: int = 64
    calls_in_flight: int = MAX_CONCURRENT_CALLS


def _token_bucket(token: bytes) -> int:
    """Return the token's hash bucket. Empty tokens left by splitting go to an extra bucket at the end."""
    return (
        hashlib.md5(token, usedforsecurity=False).digest()[0]
        if token
        else TOKEN_HASH_BUCKETS
    )


def count_hashed_tokens(texts: list[str]) -> np.ndarray:
    """Count each text's lower-cased alphanumeric tokens, bucketed by the first byte of their MD5 digest."""
    batch_ids = np.cumsum([len(text) for text in texts]) // _CHARS_PER_BATCH
    bounds = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
    return np.vstack(
        [_count_tokens(texts[start:end]) for start, end in pairwise(bounds)]
    )


def _count_tokens(texts: list[str]) -> np.ndarray:
    words = pc.ascii_split_whitespace(
        pa.array([text.lower() for text in texts], pa.large_string())
    )
    # Splitting at punctuation and hashing are slow, so they are done once per distinct word.
    vocabulary = pc.list_flatten(words).dictionary_encode()
    word_tokens = pc.split_pattern_regex(
        vocabulary.dictionary, _TOKEN_SEPARATOR_PATTERN
    )
    tokens = pc.list_flatten(word_tokens).cast(pa.large_binary()).dictionary_encode()
    token_buckets = pa.array(
        map(_token_bucket, tokens.dictionary.to_pylist()), pa.int16()
    ).take(tokens.indices)
    word_buckets = pa.ListArray.from_arrays(word_tokens.offsets, token_buckets).take(
        vocabulary.indices
    )

    text_idx = (
        pc.list_parent_indices(words)
        .take(pc.list_parent_indices(word_buckets))
        .to_numpy()
    )
    stride = TOKEN_HASH_BUCKETS + 1
    counts = np.bincount(
        text_idx * stride + pc.list_flatten(word_buckets).to_numpy(),
        minlength=len(texts) * stride,
    )
    return counts.reshape(-1, stride)[:, :TOKEN_HASH_BUCKETS]


# Needs no network access. Ignores case and word order, but is accent-sensitive.
TOKEN_COUNTS = Embedder(
    "token-counts-md5-256",
    count_hashed_tokens,
    TOKEN_HASH_BUCKETS,
    batch_size=4_096,
    calls_in_flight=1,
)


def _format_error(error: Exception) -> str:
    return f"{MODEL_ERROR}: {error!r}"


def _embed_all(texts: pa.Array, embedder: Embedder) -> pa.StructArray:
    vectors = np.zeros((len(texts), embedder.dimensions))
    errors = [None] * len(texts)

    def embed_batch(indices: np.ndarray) -> None:
        try:
            batch_vectors = np.asarray(
                embedder.embed(texts.take(indices).to_pylist()), dtype=np.float64
            )
            if (
                batch_vectors.shape != (len(indices), embedder.dimensions)
                or not np.isfinite(batch_vectors).all()
            ):
                raise ValueError(
                    f"expected {embedder.dimensions} finite numbers per text"
                )
            vectors[indices] = batch_vectors
        except MemoryError:
            raise
        except Exception as error:
            if len(indices) == 1:
                errors[indices[0]] = _format_error(error)
                return
            # Bisect the batch and retry to isolate the failing texts, so that the rest are still embedded.
            for half in np.array_split(indices, 2):
                embed_batch(half)

    non_null = np.flatnonzero(texts.is_valid())
    batches = (
        non_null[start : start + embedder.batch_size]
        for start in range(0, len(non_null), embedder.batch_size)
    )
    with ThreadPoolExecutor(embedder.calls_in_flight) as pool:
        list(pool.map(embed_batch, batches))
    error_array = pa.array(errors, pa.string())
    embeddings = from_matrix(
        vectors, is_null=pc.or_(texts.is_null(), error_array.is_valid())
    )
    return pa.StructArray.from_arrays(
        [embeddings, error_array], ["embedding", "embedding_error"]
    )


def with_embeddings(
    df: DataFrame, text_col: str, embedder: Embedder = TOKEN_COUNTS
) -> DataFrame:
    """Add `embedding`, `embedding_error` and the `embedder` name. The first two are null for null text."""

    @arrow_udf("embedding array<double>, embedding_error string")
    def embed(texts: pa.Array) -> pa.Array:
        return _embed_all(texts, embedder)

    # Mark the UDF nondeterministic, or Spark may evaluate it more than once per row.
    embedded = df.withColumn("_embedded", embed.asNondeterministic()(text_col))
    return embedded.select(
        *df.columns, "_embedded.*", lit(embedder.name).alias("embedder")
    )


def generate(prompt: Column, generator: Generator) -> Column:
    """Return a struct with the model's `answer` to the prompt or the `error`. Both are null for a null prompt."""

    def call_model(text: str | None) -> tuple[bytes | None, str | None]:
        try:
            return (
                None if text is None else generator(text).encode(errors="replace")
            ), None
        except Exception as error:
            return None, _format_error(error)

    @arrow_udf("answer string, error string")
    def generate_batch(prompts: pa.Array) -> pa.Array:
        with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
            responses = list(pool.map(call_model, prompts.to_pylist()))
        return pa.array(
            responses, pa.struct({"answer": pa.string(), "error": pa.string()})
        )

    return generate_batch.asNondeterministic()(prompt)
