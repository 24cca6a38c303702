"""Substring deduplication: remove from each document the passages that appear in a document with a lower id.

Duplicates are found in two ways. Paragraphs (lines) are bucketed by MinHash banding, verified by exact
Jaccard similarity and clustered into connected components; this finds edited copies. It misses passages
embedded in a paragraph or spanning several short ones, so every window of `min_words` words is also
compared. A window's band is its single MinHash value, and colliding windows must match verbatim.

A near-duplicate paragraph that also adds an entirely new passage may contain the first or only copy of that
passage, so only its verbatim duplicate spans are removed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lit,
    make_valid_utf8,
    min_by,
    posexplode,
    split,
    struct,
    when,
)

from quipuflow.llm.minhash import MinHash
from quipuflow.llm.ragged import Ragged
from quipuflow.llm.similar_texts import ExemptionPredicate, group_similar
from quipuflow.llm.words import (
    LOWER_CASE,
    Words,
    shingles,
    sliding_reduce,
    text_udf,
    window_fingerprints,
)
from quipuflow.llm.workspace import join_texts, aggregate_for_skew_join, workspace
from quipuflow.staging import stage

MIN_WORDS = 50
# 19 bands of 4 rows: collision probability is 99.9% at the similarity threshold and nearly 100% at 0.85.
PARAGRAPH_MINHASH = MinHash(band_rows=4, miss_chance=1e-3)

_LINES_PER_DOC = 2**31
_DEDUPED_TEXT_SCHEMA = "text string, removed_words bigint, removed array<struct<start: bigint, end: bigint>>"
_DEDUPED_TEXT_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed_words": pa.int64(),
        "removed": pa.list_(pa.struct({"start": "int64", "end": "int64"})),
    }
)


def _novel_passage_exemption(min_words: int, shingle_words: int) -> ExemptionPredicate:
    """Build a predicate that checks a text for a run of `min_words` words sharing no shingle with another text."""
    min_shingles = max(min_words - shingle_words + 1, 1)

    def has_novel_passage(
        text_shingles: np.ndarray, other_shingles: np.ndarray
    ) -> bool:
        shared_positions = np.flatnonzero(np.isin(text_shingles, other_shingles))
        return bool(
            np.diff(shared_positions, prepend=-1, append=len(text_shingles)).max()
            > min_shingles
        )

    def flag_novel_passages(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        text_shingles, other_shingles = (
            shingles(Words.of(side, LOWER_CASE).fingerprints(), shingle_words)
            for side in (texts, other_texts)
        )
        return pa.array(
            [
                has_novel_passage(text_shingles[row], other_shingles[row])
                for row in range(len(texts))
            ],
            pa.bool_(),
        )

    return lambda text, other: text_udf(flag_novel_passages, "boolean")(
        text, make_valid_utf8(other)
    )


def find_similar_paragraphs(
    docs: DataFrame, min_words: int = MIN_WORDS, minhash: MinHash = PARAGRAPH_MINHASH
) -> DataFrame:
    """Return the `doc_id` and zero-based `line` of paragraphs whose component first appears in an earlier document."""
    lines = docs.select("doc_id", posexplode(split("text", "\n")).alias("line", "text"))
    paragraphs = lines.where(
        col("text").rlike(rf"\A\s*+(?:\S++\s++){{{min_words - 1}}}\S")
    )
    keyed_paragraphs = paragraphs.selectExpr(
        f"CAST(doc_id AS decimal(19)) * {_LINES_PER_DOC} + line AS id", "text"
    )
    groups = group_similar(
        keyed_paragraphs,
        minhash,
        _novel_passage_exemption(min_words, minhash.shingle_words),
    )
    with_line = groups.withColumn("line", expr(f"int(pmod(id, {_LINES_PER_DOC}))"))
    return with_line.where("component < id - line").selectExpr(
        f"(id - line) div {_LINES_PER_DOC} AS doc_id", "line"
    )


def _minimizer_spans(text_col: str, width: int) -> Column:
    """Group consecutive windows of `width` words into spans that share a minimum shingle hash, their `band`.

    Each span records its `first` window, its number of `windows` and their combined `digest`. This is
    winnowing (Schleimer, Wilkerson and Aiken, 2003): identical windows always have the same band.
    """
    shingle_words = max(width // 3, 1)

    def find_spans(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, LOWER_CASE).fingerprints()
        windows = Ragged.ranges(
            words.offsets[:-1], np.maximum(words.sizes - width + 1, 0)
        )
        minimizers = sliding_reduce(
            window_fingerprints(words.values, shingle_words),
            width - shingle_words + 1,
            np.minimum,
        )
        is_span_start = Ragged(minimizers[windows.values], windows.offsets).changes()
        first_windows = windows.where(is_span_start)
        starts = np.flatnonzero(is_span_start)
        return first_windows.to_arrow(
            band=minimizers[first_windows.values].view(np.int64),
            digest=np.add.reduceat(
                window_fingerprints(words.values, width)[windows.values], starts
            ).view(np.int64),
            first=first_windows.values - words.offsets[first_windows.rows],
            windows=np.diff(starts, append=len(is_span_start)),
        )

    return text_udf(
        find_spans,
        "array<struct<band: bigint, digest: bigint, first: bigint, windows: bigint>>",
    )(text_col)


def _fingerprint_span_windows(text_col: str, spans: Column, width: int) -> Column:
    """Return the `first` word index and the `fingerprint` of every window in the given spans of a text."""

    def fingerprint_windows(
        texts: pa.Array, firsts: pa.Array, window_counts: pa.Array
    ) -> pa.Array:
        words = Words.of(texts, LOWER_CASE).fingerprints()
        firsts = Ragged.from_arrow(firsts)
        starts_by_span = Ragged.ranges(
            firsts.values, Ragged.from_arrow(window_counts).values
        )
        starts = Ragged(starts_by_span.values, starts_by_span.offsets[firsts.offsets])
        starts = starts.where(starts.values + width <= words.sizes[starts.rows])
        fingerprints = window_fingerprints(words.values, width)[
            words.offsets[starts.rows] + starts.values
        ]
        return starts.to_arrow(
            first=starts.values, fingerprint=fingerprints.view(np.int64)
        )

    fingerprint_udf = text_udf(
        fingerprint_windows, "array<struct<first: bigint, fingerprint: bigint>>"
    )
    return fingerprint_udf(text_col, spans["first"], spans["windows"])


def find_exact_duplicate_spans(
    docs: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return word spans [`first`, `end`) covering every window of `min_words` words found in an earlier document.

    Only about three rows per `min_words` words are shuffled. A span matching the earliest in its band is confirmed
    as a duplicate immediately. Individual windows are compared only for bands whose spans differ.
    """
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    with workspace(docs.sparkSession) as store:
        spans = store(
            texts.select("doc_id", inline(_minimizer_spans("text", min_words)))
        )
        band_stats = aggregate_for_skew_join(
            spans,
            "band",
            earliest=F.min("doc_id"),
            latest=F.max("doc_id"),
            earliest_digest=min_by("digest", "doc_id"),
            varies=F.min("digest") != F.max("digest"),
        )
        candidates = store(
            spans.join(band_stats.where("earliest < latest"), "band")
            .withColumn(
                "settled", expr("doc_id > earliest AND digest = earliest_digest")
            )
            .where("settled OR varies")
            .select("doc_id", "first", "windows", "settled")
        )
        unresolved_spans = collect_set(struct("first", "windows"))
        unresolved_docs = join_texts(
            texts,
            aggregate_for_skew_join(
                candidates.where("NOT settled"), "doc_id", doubts=unresolved_spans
            ),
            "doc_id",
        )
        windows = store(
            unresolved_docs.select(
                "doc_id",
                inline(_fingerprint_span_windows("text", col("doubts"), min_words)),
            )
        )
        fingerprint_stats = aggregate_for_skew_join(
            windows, "fingerprint", earliest=F.min("doc_id"), latest=F.max("doc_id")
        )
        duplicate_windows = windows.join(
            fingerprint_stats.where("earliest < latest"), "fingerprint"
        ).where("doc_id > earliest")
        duplicate_spans = (
            candidates.where("settled")
            .drop("settled")
            .union(duplicate_windows.select("doc_id", "first", lit(1)))
        )
        return stage(
            duplicate_spans.selectExpr(
                "doc_id", "first", f"first + windows + {min_words - 1} AS end"
            )
        )


def _remove_words(
    text: bytes, starts: np.ndarray, ends: np.ndarray, remove_mask: np.ndarray
) -> dict:
    """Remove the masked words. Keep the whitespace on one side of each interior span, preferring a line break."""
    spans = np.flatnonzero(np.diff(remove_mask, prepend=False, append=False)).reshape(
        -1, 2
    )
    segments, cursor = [], 0
    for first, end in spans.tolist():
        prev_end = ends[first - 1] if first else 0
        next_start = starts[end] if end < len(starts) else len(text)
        segments.append(text[cursor:prev_end])
        if first and end < len(starts):
            segments.append(
                max(
                    text[prev_end : starts[first]],
                    text[ends[end - 1] : next_start],
                    key=lambda gap: b"\n" in gap,
                )
            )
        cursor = next_start
    byte_spans = np.column_stack([starts[spans[:, 0]], ends[spans[:, 1] - 1]])
    continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    return {
        "text": b"".join([*segments, text[cursor:]]),
        "removed_words": int(remove_mask.sum()),
        "removed": list(
            map(
                tuple,
                (byte_spans - np.searchsorted(continuation_bytes, byte_spans)).tolist(),
            )
        ),
    }


def _cut_texts(
    texts: pa.Array, lines: pa.Array, firsts: pa.Array, ends: pa.Array
) -> pa.Array:
    words = Words.of(texts, LOWER_CASE)
    lines, firsts, ends = map(Ragged.from_arrow, (lines, firsts, ends))
    results = [None] * len(texts)
    for row in np.flatnonzero(lines.sizes + firsts.sizes).tolist():
        text = texts[row].as_buffer().to_pybytes()
        word_starts, word_ends = words.spans_in(row)
        word_indices = np.arange(len(word_starts))
        n_started, n_ended = (
            np.searchsorted(np.sort(bounds[row]), word_indices, "right")
            for bounds in (firsts, ends)
        )
        word_lines = np.searchsorted(
            np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")), word_starts
        )
        results[row] = _remove_words(
            text,
            word_starts,
            word_ends,
            (n_started > n_ended) | np.isin(word_lines, lines[row]),
        )
    return pa.array(results, _DEDUPED_TEXT_ARROW_TYPE)


def _with_deduped_text(docs: DataFrame, min_words: int, minhash: MinHash) -> DataFrame:
    """Return each row as a `doc` struct with its deduplicated text in `cut`, which is null if nothing was removed."""
    removals = find_similar_paragraphs(docs, min_words, minhash).unionByName(
        find_exact_duplicate_spans(docs, min_words).selectExpr(
            "doc_id", "struct(first, end) AS span"
        ),
        allowMissingColumns=True,
    )
    # The collected sets are bounded by the document's word count.
    removals_by_doc = aggregate_for_skew_join(
        removals, "doc_id", lines=collect_set("line"), spans=collect_set("span")
    )
    joined = join_texts(
        docs.select("doc_id", struct("*").alias("doc")),
        removals_by_doc,
        "doc_id",
        "left",
    )
    removal_cols = (
        coalesce(name, array()) for name in ("lines", "spans.first", "spans.end")
    )
    deduped = text_udf(_cut_texts, _DEDUPED_TEXT_SCHEMA)(
        when(col("lines").isNotNull(), col("doc.text")), *removal_cols
    )
    return joined.select("doc", deduped.alias("cut"))


def find_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, minhash: MinHash = PARAGRAPH_MINHASH
) -> DataFrame:
    """Return each row's `doc_id`, `has_repeats`, `removed_words`, `removed` character spans and remaining `text`.

    The document with the lowest id keeps a passage, and repeats within a document are ignored. Null, empty and
    short texts and rows with a null id are unchanged. Rows sharing an id are treated as duplicates and get the
    same removals.
    """
    return _with_deduped_text(
        docs.select("doc_id", "text"), min_words, minhash
    ).selectExpr(
        "doc.doc_id",
        "cut.text IS NOT NULL AS has_repeats",
        "coalesce(cut.removed_words, 0) AS removed_words",
        "coalesce(cut.removed, array()) AS removed",
        "coalesce(cut.text, doc.text) AS text",
    )


def drop_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, minhash: MinHash = PARAGRAPH_MINHASH
) -> DataFrame:
    """Remove repeated passages from `text`, preserving all columns and dropping rows that become empty."""
    deduped_doc = col("doc").withField("text", coalesce("cut.text", "doc.text"))
    # Avoid a filter here: predicate pushdown would evaluate the removal UDF twice.
    rows = when(col("cut.text") == "", array()).otherwise(array(deduped_doc))
    return _with_deduped_text(docs, min_words, minhash).select(inline(rows))
