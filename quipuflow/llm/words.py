"""Handing texts to tasks in slices of bounded size, and fingerprinting all words of a slice at once."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from quipuflow.llm.ragged import Ragged
from quipuflow.staging import BATCH_BYTES, BATCH_BYTES_SETTING

# Small enough that the arrays made from a slice stay in a core's cache.
SLICE_BYTES = 2**19


def _build_translation_table(separators: str, capitals: str = "") -> bytes:
    return bytes.maketrans(
        (separators + capitals).encode(),
        (" " * len(separators) + capitals.lower()).encode(),
    )


# Ways to read a text: what separates its words, and whether A-Z count as a-z.
AS_WRITTEN = _build_translation_table(string.whitespace)
LOWER_CASE = _build_translation_table(string.whitespace, string.ascii_uppercase)
UNPUNCTUATED = _build_translation_table(
    string.whitespace + string.punctuation, string.ascii_uppercase
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Make Arrow batches small enough for whole documents, unless the session has chosen their size."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive stretches of about `SLICE_BYTES`. A longer text is not cut; it ends its stretch."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    stretch = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(stretch)) + 1).tolist(), len(texts)]
    ):
        yield slice(start, end)


def _sanitize_utf8(text: Column | str) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


def text_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """A column function that calls `function` on slices of a text column, and of any further columns.

    A null text arrives empty, and bytes that are not UTF-8 as U+FFFD.
    """
    limit_arrow_batch_size(SparkSession.active())

    def by_slice(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(*(column[part] for column in columns))
                for part in iter_text_slices(columns[0])
            ]
        )

    by_slice.__name__ = function.__name__
    in_tasks = arrow_udf(by_slice, return_type)
    return lambda text, *others: in_tasks(_sanitize_utf8(text), *others)


def map_text_slices(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """`mapInArrow` over slices of the rows, whose `text` arrives as in `text_udf`."""
    limit_arrow_batch_size(rows.sparkSession)

    def by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return function(
            batch[part]
            for batch in batches
            if len(batch)
            for part in iter_text_slices(batch["text"])
        )

    by_slice.__name__ = function.__name__
    return rows.withColumn("text", _sanitize_utf8("text")).mapInArrow(by_slice, schema)


def mix64(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit numbers, after which every bit depends on all."""
    numbers = numbers ^ (numbers >> 32)
    for _ in range(2):
        numbers *= _GOLDEN_RATIO
        numbers ^= numbers >> 29
    return numbers


@dataclass(frozen=True)
class Words:
    """The words of some texts as spans of `data`, in which a space precedes and follows every text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, spelling: bytes) -> "Words":
        """Find the words of `texts`; those of text `i` are numbered from `offsets[i]`."""
        raw = texts.cast(pa.large_binary()).to_pylist()
        # The padding lets eight bytes be read from the start of any word.
        data = np.frombuffer(
            b" ".join([b"", *raw, b" " * 8]).translate(spelling), np.uint8
        )
        in_word = data != ord(" ")
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        text_starts = np.cumsum([1, *(len(text) + 1 for text in raw)])
        return cls(
            data, starts, ends, text_starts, np.searchsorted(starts, text_starts)
        )

    def spans_in(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the words of one text start and end, in bytes from its beginning."""
        own = slice(self.offsets[text], self.offsets[text + 1])
        return (
            self.starts[own] - self.text_starts[text],
            self.ends[own] - self.text_starts[text],
        )

    def fingerprints(self) -> Ragged:
        """A 64-bit hash of each word of each text."""
        eight_bytes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        sizes = self.ends - self.starts
        sums = (
            eight_bytes[self.starts] & _LOW_BYTES[np.minimum(sizes, 8)]
        ) * _GOLDEN_RATIO + sizes.view(np.uint64)
        long = np.flatnonzero(sizes > 8)
        steps = Ragged.ranges(1, (sizes[long] - 1) >> 3)
        word = long[steps.rows]
        skipped = steps.values << 3
        rests = (
            eight_bytes[self.starts[word] + skipped]
            & _LOW_BYTES[np.minimum(sizes[word] - skipped, 8)]
        )
        sums[long] += np.add.reduceat(
            mix64(rests + skipped.view(np.uint64) * _GOLDEN_RATIO), steps.offsets[:-1]
        )
        return Ragged(mix64(sums), self.offsets)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Fold every `width` consecutive values, by combining two windows of half that width, which may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def window_fingerprints(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive word fingerprints."""
    return sliding_reduce(
        words, width, lambda first, second: mix64(first * _GOLDEN_RATIO + second)
    )


def shingles(words: Ragged, width: int) -> Ragged:
    """A hash of each text's runs of `width` words. A text of fewer words has one run, and one without has none."""
    gap = width - 1
    starts = words.offsets[:-1] + gap * np.arange(len(words))
    apart = np.zeros(len(words.values) + gap * len(words), np.uint64)
    apart[Ragged.ranges(starts, words.sizes).values] = words.values
    runs = Ragged.ranges(starts, np.maximum(words.sizes - gap, words.sizes > 0))
    return Ragged(window_fingerprints(apart, width)[runs.values], runs.offsets)
