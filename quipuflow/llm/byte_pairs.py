"""Byte-level BPE tokenization using tiktoken and a local rank file."""

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size

from quipuflow.llm.ragged import Ragged
from quipuflow.llm.words import limit_arrow_batch_size, text_udf

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the rank file. BPE merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

SEGMENT_CHARS = 2**15
# Positions that no `SPLIT_PATTERN` match or lookahead crosses: before a run of whitespace, and between
# a letter or digit and a punctuation mark.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[!-/:-@\[-`{-~、。，])"
)


def split_into_segments(text: str, segment_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every `segment_chars` characters, without affecting tokenization."""
    start = 0
    while len(text) - start > segment_chars and (
        boundary := _SAFE_BOUNDARY.search(text, start + segment_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


@dataclass(frozen=True)
class BytePairCodec:
    """Column functions for converting between text and token IDs. Special tokens are treated as ordinary text.

    Only the vocabulary is broadcast, and each worker builds its tokenizer from it once.
    """

    splitting: Broadcast
    unsplitting: Broadcast
    segment_chars: int

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        rank_file: str | None = None,
        segment_chars: int = SEGMENT_CHARS,
    ) -> "BytePairCodec":
        """Load a codec from a file of base64 tokens and ranks, by default `DEFAULT_RANK_FILE` in `$TOKENIZER_DIR`."""
        path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        entries = (line.split() for line in path.read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        encodings = (
            tiktoken.Encoding(
                path.stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (SPLIT_PATTERN, r"[\s\S]+")
        )
        return cls(*map(spark.sparkContext.broadcast, encodings), segment_chars)

    def _id_runs(self, text: str) -> Iterator[np.ndarray]:
        for segment in split_into_segments(text, self.segment_chars):
            if len(segment) <= 2 * self.segment_chars:
                yield self.splitting.value.encode_to_numpy(
                    segment, disallowed_special=()
                )
            else:
                # Pre-tokenize here, since a long run with no boundary can overflow tiktoken's regex stack.
                for match in regex.finditer(SPLIT_PATTERN, segment):
                    yield self.unsplitting.value.encode_to_numpy(
                        match[0], disallowed_special=()
                    )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token IDs, returning an empty array for null or empty text."""

        def encode_texts(texts: pa.Array) -> pa.Array:
            ids = [
                np.concatenate(list(self._id_runs(text))).view(np.int32)
                for text in texts.to_pylist()
            ]
            return Ragged.of_sizes(
                np.concatenate([np.empty(0, np.int32), *ids]), list(map(len, ids))
            ).to_arrow()

        return text_udf(encode_texts, "array<int>")(text)

    def count(self, text: Column | str) -> Column:
        """Count the tokens `encode` would produce, without transferring the IDs out of the Python worker."""

        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(
                [sum(map(len, self._id_runs(text))) for text in texts.to_pylist()],
                pa.int64(),
            )

        return text_udf(count_tokens, "bigint")(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token IDs to raw bytes, which may end in an incomplete UTF-8 sequence.

        Return null if the array is null or contains a null or unknown ID.
        """
        limit_arrow_batch_size(SparkSession.active())

        def decode_row(row: pa.ListScalar) -> bytes | None:
            if not row.is_valid or row.values.null_count:
                return None
            try:
                return self.splitting.value.decode_bytes(row.values.to_numpy().tolist())
            except (KeyError, OverflowError):
                return None

        @arrow_udf("binary")
        def decode_ids(rows: pa.Array) -> pa.Array:
            return pa.array(list(map(decode_row, rows)), pa.binary())

        return decode_ids(token_ids)


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return `doc_id`, `token_ids` and `n_tokens` for every row, including duplicates and null IDs, with no shuffle."""
    encoded_df = docs.select("doc_id", codec.encode("text").alias("token_ids"))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))
