"""Detect documents that contain a benchmark item, verbatim or paraphrased, using latent semantic retrieval.

Items and full documents are split into overlapping passages. Each passage is a TF-IDF vector over the benchmark
vocabulary, with frequencies from the whole corpus, projected into a latent space by randomised SVD. Every corpus
passage is compared with every benchmark passage by cosine similarity. Candidates are then verified by word-level
longest common subsequence (LCS), with a lower threshold if the item's answer appears nearby.
Short items are also compared with shorter passages, where surrounding words dilute a leak less. Verbatim copies
are found by exact lookup as well, so detecting them does not depend on the latent space.

The whole corpus is scanned in place for the frequencies, the SVD and the search. A benchmark too large to
broadcast is indexed in blocks. Each block has its own SVD, and each search pass covers several blocks.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    concat,
    explode_outer,
    expr,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from quipuflow.llm.ragged import Ragged
from quipuflow.llm.randomized_svd import Batches, Scan, right_singular_vectors
from quipuflow.llm.words import (
    UNPUNCTUATED,
    Words,
    map_text_slices,
    text_udf,
    window_fingerprints,
)
from quipuflow.llm.workspace import join_texts, aggregate_for_skew_join
from quipuflow.staging import stage

# Approximate size of a benchmark block (one latent space each), and the number of blocks searched per corpus scan.
BLOCK_BYTES = 400_000
BLOCKS_PER_SCAN = 4
# Word frequencies are counted by hash bucket to bound the frequency table regardless of benchmark size.
FREQUENCY_BUCKETS = 2**22
# Items without an explicit answer usually end with it, so this many trailing words are used as a fallback.
CLOSING_WORDS = 3
_OPENING_WORDS = 8
_ROWS_AT_ONCE = 256

_LEAKS = "array<struct<item_id: bigint, overlap: double, cosine: double, has_answer: boolean>>"
_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": "int64",
            "overlap": "float64",
            "cosine": "float64",
            "has_answer": "bool",
        }
    )
)


@dataclass(frozen=True)
class SearchConfig:
    """Contamination search settings. Passages start every `stride` words and are `2 * stride` words long.

    The corpus is also split at a half and a quarter of that stride, for items that fit in those shorter passages.
    The SVD is fitted on the benchmark and all corpus passages, with equal total weight for each side. A candidate
    must meet `min_cosine`, and its projection onto the item passage's vector must exceed `min_reach` times that
    vector's norm, because a single rare word can give a high cosine. It is confirmed if a fraction `min_overlap` of
    the passage's words appear close together and in order, or `min_overlap_with_answer` if the answer is present.
    Items with fewer than `min_item_words` words would match by chance, so they require an exact match with the
    answer nearby. Such items are skipped if they have no answer.
    """

    stride: int = 24
    rank: int = 256
    min_cosine: float = 0.4
    min_reach: float = 0.25
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_item_words: int = 8


def _word_fingerprints(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    return Words.of(pc.utf8_lower(texts), UNPUNCTUATED).fingerprints()


def _hash_bucket(words: np.ndarray) -> np.ndarray:
    return (words % FREQUENCY_BUCKETS).astype(np.int32)


@dataclass(frozen=True)
class _Passages:
    """Overlapping passages. Passage `i` is row `firsts.values[i]` of `halves` plus the following row.

    `firsts` has one row per text. Each half holds its sorted distinct term ids, padded with the vocabulary size.
    """

    halves: np.ndarray
    firsts: Ragged

    @classmethod
    def of(cls, words: Ragged, vocabulary: np.ndarray, stride: int) -> "_Passages":
        half_counts = np.maximum(-(-words.sizes // stride), 2 * (words.sizes > 0))
        starts = np.cumsum(half_counts) - half_counts
        halves = np.full((half_counts.sum(), stride), len(vocabulary), np.int32)
        term_ids = pc.index_in(words.values, pa.array(vocabulary)).fill_null(
            len(vocabulary)
        )
        halves.ravel()[
            Ragged.ranges(starts * stride, words.sizes).values
        ] = term_ids.to_numpy()
        halves.sort(axis=1)
        np.putmask(halves[:, 1:], halves[:, 1:] == halves[:, :-1], len(vocabulary))
        halves.sort(axis=1)
        return cls(halves, Ragged.ranges(starts, np.maximum(half_counts - 1, 0)))

    def places(self, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and starting word offset of each passage."""
        return self.firsts.rows, Ragged.ranges(0, self.firsts.sizes).values * stride

    def project(self, term_vectors: np.ndarray) -> np.ndarray:
        """Sum the term vectors of each passage. Halves are batched by term count."""
        term_counts = np.count_nonzero(self.halves < len(term_vectors) - 1, axis=1)
        order = np.argsort(term_counts)
        sums = np.empty((len(order), term_vectors.shape[1]), np.float32)
        for start in range(0, len(order), _ROWS_AT_ONCE):
            batch_rows = order[start : start + _ROWS_AT_ONCE]
            batch_sums = np.zeros((len(batch_rows), term_vectors.shape[1]), np.float32)
            for term_ids in self.halves[batch_rows, : term_counts[batch_rows[-1]]].T:
                batch_sums += term_vectors.take(term_ids, axis=0)
            sums[batch_rows] = batch_sums
        return (sums[:-1] + sums[1:])[self.firsts.values]


def lcs_length(pattern: Sequence[int], words: Sequence[int]) -> int:
    """Return the longest common subsequence length, using the bit-parallel method of Crochemore et al. (2001)."""
    position_masks = dict.fromkeys(pattern, 0)
    for position, word in enumerate(pattern):
        position_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(pattern)) - 1
    for word_mask in filter(None, map(position_masks.get, words)):
        matched = unmatched & word_mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(pattern) - unmatched.bit_count()


def _max_overlap_ratio(pattern: list[int], region: list[int], least: float) -> float:
    """Return the largest fraction of `pattern` matched in order within a sliding window 1.5 times its length.

    Return 0 early if even the whole `region` scores below `least`.
    """
    if lcs_length(pattern, region) < least * len(pattern):
        return 0.0
    starts = range(0, len(region), max(len(pattern) // 4, 1))
    return max(
        lcs_length(pattern, region[pos : pos + len(pattern) * 3 // 2]) for pos in starts
    ) / len(pattern)


@dataclass(frozen=True)
class _Phrases:
    """Exact-match phrase index. `numbers` maps each phrase to its indices in the input list."""

    numbers: dict[bytes, list[int]]
    # Prefix width -> prefix fingerprint -> lengths of the phrases with that prefix.
    openings: dict[int, dict[int, set[int]]]

    @classmethod
    def of(cls, phrases: list[list[int]]) -> "_Phrases":
        phrase_indices, prefixes = {}, {}
        for phrase_idx, phrase in enumerate(phrases):
            words = np.array(phrase, np.uint64)
            width = min(len(phrase), _OPENING_WORDS)
            phrase_indices.setdefault(words.tobytes(), []).append(phrase_idx)
            prefix = window_fingerprints(words[:width], width).item()
            prefixes.setdefault(width, {}).setdefault(prefix, set()).add(len(phrase))
        return cls(phrase_indices, prefixes)

    def find(self, words: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, start word offset, end word offset, phrase index) for every exact match."""
        for width, sizes in self.openings.items():
            windows = window_fingerprints(words.values, width)
            hits = np.flatnonzero(pc.is_in(windows, pa.array(list(sizes), pa.uint64())))
            text_indices = np.searchsorted(words.offsets, hits, "right") - 1
            starts = hits - words.offsets[text_indices]
            for text_idx, start, prefix in zip(
                text_indices.tolist(), starts.tolist(), windows[hits].tolist()
            ):
                for span in (
                    words[text_idx][start : start + size] for size in sizes[prefix]
                ):
                    for phrase_idx in self.numbers.get(span.tobytes(), ()):
                        yield text_idx, start, start + len(span), phrase_idx


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Latent-space index of one benchmark block. Passages are stored as unit `directions` and norms (`lengths`)."""

    search: SearchConfig
    vocabulary: np.ndarray
    term_vectors: np.ndarray
    directions: np.ndarray
    lengths: np.ndarray
    # One entry per passage: (item id, passage words, answer bytes, item word count).
    entries: list[tuple[int | None, list[int], bytes, int]]
    # Whether each entry's item has fewer than `min_item_words` words.
    short: np.ndarray
    # Corpus stride -> indices of the entries to compare at that stride.
    sought: dict[int, np.ndarray]
    phrases: _Phrases

    def close_pairs(
        self, passages: _Passages, entry_ids: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Compare `passages` with the given entries and yield (passage index, entry index, cosine) for each match."""
        vectors = passages.project(self.term_vectors)
        directions = self.directions[entry_ids]
        norms = self.lengths[entry_ids]
        for start in range(0, len(vectors), 4 * _ROWS_AT_ONCE):
            batch = vectors[start : start + 4 * _ROWS_AT_ONCE]
            dot_products = batch @ directions.T
            rows, cols = np.divmod(
                np.flatnonzero(dot_products > self.search.min_reach * norms), len(norms)
            )
            cosines = (
                dot_products[rows, cols]
                / np.sqrt(np.einsum("ij,ij->i", batch, batch))[rows]
            )
            mask = cosines >= self.search.min_cosine
            yield from zip(
                (start + rows[mask]).tolist(),
                entry_ids[cols[mask]].tolist(),
                cosines[mask].tolist(),
            )

    def candidates(self, words: Ragged) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (text index, start, end, entry index, cosine) for each candidate span. Exact matches get cosine 1."""
        for exact_match in self.phrases.find(words):
            yield *exact_match, 1.0
        for stride, entry_ids in self.sought.items():
            passages = _Passages.of(words, self.vocabulary, stride)
            text_indices, starts = passages.places(stride)
            for passage, entry_id, cosine in self.close_pairs(passages, entry_ids):
                yield text_indices[passage], starts[passage], starts[
                    passage
                ] + 2 * stride, entry_id, cosine

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark items confirmed in each text, keeping the best match per item."""
        config = self.search
        words = _word_fingerprints(texts)
        matches = [{} for _ in range(len(texts))]
        for text_idx, start, end, entry_id, cosine in self.candidates(words):
            item_id, pattern, answer, item_length = self.entries[entry_id]
            text = words[text_idx]
            lo, hi = max(start - 2 * item_length, 0), end + 2 * item_length
            if self.short[entry_id] and not any(
                answer in span.tobytes() for span in (text[lo:start], text[end:hi])
            ):
                continue
            has_answer = answer in text[lo:hi].tobytes()
            cutoff = (
                config.min_overlap_with_answer if has_answer else config.min_overlap
            )
            overlap = _max_overlap_ratio(
                pattern,
                text[max(start - len(pattern), 0) : end + len(pattern)].tolist(),
                cutoff,
            )
            if overlap >= cutoff:
                best = matches[text_idx]
                best[item_id] = max(
                    best.get(item_id, ()), (overlap, round(cosine, 4), has_answer)
                )
        return pa.array(
            [[(item, *match) for item, match in best.items()] for best in matches],
            _LEAKS_TYPE,
        )


def _count_buckets(
    texts: DataFrame, buckets: np.ndarray, stride: int
) -> tuple[np.ndarray, int]:
    """Return the number of half passages containing each hash bucket, and the total number of half passages."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(buckets) + 1, np.int64)
        for batch in batches:
            words = _word_fingerprints(batch["text"])
            halves = _Passages.of(
                Ragged(_hash_bucket(words.values), words.offsets), buckets, stride
            ).halves
            counts += np.bincount(halves.ravel(), minlength=len(counts))
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        map_text_slices(texts, count_terms, "term bigint, count bigint")
        .groupBy("term")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(len(buckets) + 1)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts[:-1], int(counts.sum()) // stride


@dataclass(frozen=True)
class _Background:
    """Corpus data shared by all blocks: the `idf` of the benchmark's word `buckets`, and the weighted `texts`."""

    buckets: np.ndarray
    idf: np.ndarray
    texts: DataFrame

    @classmethod
    def of(
        cls, texts: DataFrame, item_texts: DataFrame, config: SearchConfig
    ) -> "_Background":
        def extract_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "bucket": np.unique(
                            _hash_bucket(_word_fingerprints(batch["text"]).values)
                        )
                    }
                )

        buckets = np.sort(
            map_text_slices(item_texts, extract_buckets, "bucket int")
            .distinct()
            .toArrow()[0]
            .to_numpy()
        )
        # Include the benchmark in the counts so the weights stay valid if the corpus is tiny or just one item.
        counts, n_passages = _count_buckets(
            texts.union(item_texts), buckets, config.stride
        )
        weighted_df = texts.withColumn("weight", lit(max(n_passages, 1) ** -0.5))
        return cls(buckets, np.log((n_passages + 2) / (counts + 1)), weighted_df)

    def term_weights(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return the IDF of each term, followed by 0 for the padding index."""
        return np.append(
            self.idf[np.searchsorted(self.buckets, _hash_bucket(vocabulary))], 0
        ).astype(np.float32)


def _tf_idf_rows(vocabulary: np.ndarray, idf: np.ndarray, stride: int) -> Scan:
    """Build a scan that reads each passage as a sparse TF-IDF row, with a norm of roughly its text's `weight`."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = _Passages.of(
                _word_fingerprints(batch["text"]), vocabulary, stride
            )
            term_ids = np.hstack(
                [passages.halves[passages.firsts.values + half] for half in (0, 1)]
            )
            scales = batch["weight"].to_numpy()[passages.firsts.rows] / (
                np.linalg.norm(idf[term_ids], axis=1) + 1e-12
            )
            columns = Ragged.of_sizes(
                term_ids[term_ids < len(vocabulary)],
                (term_ids < len(vocabulary)).sum(axis=1),
            )
            values = Ragged(idf[columns.values] * scales[columns.rows], columns.offsets)
            yield pa.record_batch(
                {"columns": columns.to_arrow(), "values": values.to_arrow()}
            )

    def scan(
        texts: DataFrame, func: Callable[[Batches], Batches], schema: str
    ) -> DataFrame:
        return map_text_slices(texts, lambda batches: func(vectorize(batches)), schema)

    return scan


def _build_index(
    block: DataFrame, background: _Background, config: SearchConfig
) -> _BenchmarkIndex | None:
    """Build the index for one benchmark block, or return None if it has no searchable items."""
    items = block.toArrow().sort_by([(name, "ascending") for name in block.columns])
    text_lengths, answer_lengths = (
        _word_fingerprints(items[name]).sizes for name in ("text", "answer")
    )
    items = items.filter(
        text_lengths >= np.where(answer_lengths > 0, 1, config.min_item_words)
    )
    if not len(items):
        return None
    words = _word_fingerprints(items["text"])
    answers = _word_fingerprints(items["answer"])
    vocabulary = np.unique(words.values)
    passages = _Passages.of(words, vocabulary, config.stride)
    idf = background.term_weights(vocabulary)

    train_df = block.select(
        "text", lit(len(passages.firsts.values) ** -0.5).alias("weight")
    ).union(background.texts)
    tf_idf_scan = _tf_idf_rows(vocabulary, idf, config.stride)
    basis = right_singular_vectors(
        train_df, len(vocabulary), config.rank, scan=tf_idf_scan
    )

    term_vectors = np.pad(basis, ((0, 1), (0, 0))) * idf[:, None]
    vectors = passages.project(term_vectors)
    norms = np.linalg.norm(vectors, axis=1) + np.float32(1e-12)
    item_ids = items["item_id"].to_pylist()
    entries = []
    for item_idx, start in zip(*passages.places(config.stride)):
        answer = (
            answers[item_idx]
            if len(answers[item_idx])
            else words[item_idx][-CLOSING_WORDS:]
        )
        pattern = words[item_idx][start : start + 2 * config.stride].tolist()
        entries.append(
            (
                item_ids[item_idx],
                pattern,
                answer.tobytes(),
                len(words[item_idx]) + len(answer),
            )
        )
    patterns = [entry[1] for entry in entries]
    sizes = np.array(list(map(len, patterns)))
    phrases = _Phrases.of(patterns)
    is_short = words.sizes[passages.firsts.rows] < config.min_item_words
    strides = [math.ceil(config.stride / divisor) for divisor in (1, 2, 4)]
    eligible_ids = {
        stride: np.flatnonzero(~is_short & (sizes <= 2 * stride)) for stride in strides
    }
    entry_ids = {stride: ids for stride, ids in eligible_ids.items() if len(ids)}
    directions = vectors / norms[:, None]
    return _BenchmarkIndex(
        config,
        vocabulary,
        term_vectors,
        directions,
        norms,
        entries,
        is_short,
        entry_ids,
        phrases,
    )


def _leak_columns(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> Iterator[Column]:
    """Yield one column per corpus scan (at least one), listing the items from its blocks that appear in `text`."""
    answer_expr = "answer" if "answer" in benchmark.columns else "NULL"
    items = benchmark.selectExpr(
        "CAST(item_id AS bigint) AS item_id",
        "make_valid_utf8(coalesce(text, '')) AS text",
        f"make_valid_utf8(coalesce(string({answer_expr}), '')) AS answer",
    )
    items = stage(items.distinct())
    total_bytes = items.agg(
        expr("sum(octet_length(text) + octet_length(answer))")
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / BLOCK_BYTES)
    background = _Background.of(docs.select("text"), items.select("text"), config)

    def find_leaks(block: int) -> Column:
        index = _build_index(
            items.where(pmod(xxhash64(*items.columns), n_blocks) == block),
            background,
            config,
        )
        return text_udf(index.leaks, _LEAKS)("text") if index else array().cast(_LEAKS)

    for start in range(0, n_blocks, BLOCKS_PER_SCAN):
        yield sort_array(
            concat(
                *map(find_leaks, range(start, min(start + BLOCKS_PER_SCAN, n_blocks)))
            )
        )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return each row as a `doc` struct with its `leaks`.

    The last scan runs inline. Results of earlier scans are staged and joined back on a digest of the text.
    """
    digest = sha2("text", 256).alias("digest")
    leak_cols = _leak_columns(docs, benchmark, config)
    prior_df = None
    leaks = next(leak_cols)
    for next_leaks in leak_cols:
        matches_df = stage(
            docs.select(digest, explode_outer(leaks).alias("leak")).dropna().distinct()
        )
        leaks = next_leaks
        prior_df = matches_df if prior_df is None else prior_df.union(matches_df)
    if prior_df is None:
        return docs.select(struct("*").alias("doc"), leaks.alias("leaks"))
    df = docs.select(struct("*").alias("doc"), leaks.alias("leaks"), digest)
    joined_df = join_texts(
        df,
        aggregate_for_skew_join(prior_df, "digest", earlier=collect_list("leak")),
        "digest",
        "left",
    )
    return joined_df.selectExpr(
        "doc", "sort_array(concat(leaks, coalesce(earlier, array()))) AS leaks"
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and `leaks` (one per matched benchmark item) for every row.

    `benchmark` has `item_id`, `text` and an optional `answer`. Case and punctuation are ignored. Null and empty texts
    are never flagged, and an empty benchmark flags nothing. Duplicate rows and null ids are searched like any others.
    """
    leaks_df = _with_leaks(docs.select("doc_id", "text"), benchmark, config)
    return leaks_df.selectExpr("doc.doc_id", "size(leaks) > 0 AS contaminated", "leaks")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    return _with_leaks(docs, benchmark, config).where("size(leaks) = 0").select("doc.*")
