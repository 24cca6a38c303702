"""A bag-of-subwords toxicity classifier based on fastText (Joulin et al., 2016; Bojanowski et al., 2017).

Each text is represented by the mean embedding of its words' character n-grams and scored by a linear softmax
layer. The embeddings and softmax are trained jointly. A misspelling unseen in training shares most of its
n-grams with the intended word, so it gets a similar embedding.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quipuflow.llm.labelled import (
    TrainingLimits,
    classify,
    collect_examples,
    select_labelled_texts,
    sigmoid,
)
from quipuflow.llm.ragged import Ragged
from quipuflow.llm.words import UNPUNCTUATED, map_text_slices, text_udf
from quipuflow.llm.workspace import Store, workspace
from quipuflow.operators.sums import (
    PARTIAL_SUMS,
    merge_partial_sums,
    build_partial_sums_batch,
)

THRESHOLD = 0.3
SHORTEST_GRAM, LONGEST_GRAM = 3, 6
BUCKET_BITS = 21
_EVIDENCE_PER_TEXT = 3
_CHARS_AT_ONCE = 2**16
_HASH_FACTOR = np.uint32(0x9E3779B1)
_ENTRIES_PER_TASK = 2**22
_FLAT_TYPES = {
    "sizes": np.int32,
    "slots": np.int32,
    "shares": np.float32,
    "labels": np.int32,
}


@dataclass(frozen=True)
class Training:
    """Training configuration. Only the `subwords` most predictive n-grams get an embedding; the rest count as zero.

    With `every_row`, training uses all labelled rows, and `bound` only limits what is collected to the driver.
    """

    subwords: int = 8_192
    dimensions: int = 16
    epochs: int = 150
    learning_rate: float = 0.6
    seed: int = 0
    bound: TrainingLimits = TrainingLimits()
    every_row: bool = False


def _hash_char_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (text indices, hash buckets) for every word's character n-grams, including word boundaries."""
    lowered = pc.utf8_lower(texts)
    joined = b" ".join(
        [b"", *lowered.cast(pa.large_binary()).to_pylist(), b" " * LONGEST_GRAM]
    )
    chars = np.frombuffer(
        joined.translate(UNPUNCTUATED).decode().encode("utf-32-le"), np.uint32
    )
    text_idx_by_char = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.utf8_length(lowered).to_numpy() + 1
    )
    for start in range(0, len(text_idx_by_char), _CHARS_AT_ONCE):
        text_idx = text_idx_by_char[start : start + _CHARS_AT_ONCE]
        shifted_chars = [
            chars[start + offset : start + offset + len(text_idx)]
            for offset in range(LONGEST_GRAM)
        ]
        hashes = np.zeros(len(text_idx), np.uint32)
        within_word = np.ones(len(text_idx), bool)
        for length, char in enumerate(shifted_chars, start=1):
            hashes = (hashes ^ (hashes >> 15) ^ char) * _HASH_FACTOR
            if length >= SHORTEST_GRAM:
                positions = np.flatnonzero(within_word)
                yield text_idx[positions], hashes[positions] >> (32 - BUCKET_BITS)
            if length > 1:
                within_word &= char != ord(" ")


def _count_text_bucket_pairs(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, bucket) pairs and their counts."""
    keys = [
        text_idx.astype(np.int64) << BUCKET_BITS | buckets
        for text_idx, buckets in batches
    ]
    pairs, counts = np.unique(
        np.concatenate([np.empty(0, np.int64), *keys]), return_counts=True
    )
    return pairs >> BUCKET_BITS, pairs & (2**BUCKET_BITS - 1), counts


@dataclass(frozen=True)
class ToxicityModel:
    """One embedding in `vectors` per hash bucket in `buckets`, and the `weights` and `biases` of a binary softmax."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null or wordless texts use only the biases."""
        # The logits are linear in the mean embedding, so each n-gram's log-odds contribution can be precomputed.
        log_odds = np.zeros(2**BUCKET_BITS, np.float32)
        log_odds[self.buckets] = self.vectors @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        log_odds_bc = SparkSession.active().sparkContext.broadcast(log_odds)
        bias = self.biases[1] - self.biases[0]

        def score_toxicity(texts: pa.Array) -> pa.Array:
            sums, counts = np.zeros((2, len(texts)))
            for text_idx, buckets in _hash_char_ngrams(texts):
                contributions = log_odds_bc.value.take(buckets)
                nonzero = np.flatnonzero(contributions != 0)
                sums += np.bincount(
                    text_idx[nonzero], contributions[nonzero], len(texts)
                )
                counts += np.diff(
                    np.searchsorted(text_idx, np.arange(len(texts) + 1, dtype=np.int32))
                )
            return pa.array(sigmoid(bias + sums / np.maximum(counts, 1)).round(10))

        return text_udf(score_toxicity, "double")(text)


def _count_ngrams_by_class(texts: DataFrame) -> pa.Table:
    """Count each n-gram `bucket` in `clean` and `toxic` texts, capped at `_EVIDENCE_PER_TEXT` occurrences per text."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << BUCKET_BITS, np.int64)
        for batch in batches:
            text_idx, buckets, pair_counts = _count_text_bucket_pairs(
                _hash_char_ngrams(batch["text"])
            )
            np.add.at(
                counts,
                2 * buckets + batch["label"].to_numpy()[text_idx],
                np.minimum(pair_counts, _EVIDENCE_PER_TEXT),
            )
        clean, toxic = counts.reshape(-1, 2).T
        seen = np.flatnonzero(clean + toxic)
        yield pa.record_batch(
            {"bucket": seen, "clean": clean[seen], "toxic": toxic[seen]}
        )

    partial_counts = map_text_slices(
        texts, count_ngrams, "bucket bigint, clean bigint, toxic bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    return totals.where("toxic > 1").toArrow().sort_by("bucket")


def _select_predictive_buckets(
    class_counts: pa.Table, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most confidently overrepresented in toxic texts, with association strengths from 0 to 1."""
    buckets, clean, toxic = (column.to_numpy() for column in class_counts.columns)
    counts = clean + toxic
    base_rate = toxic.sum() / max((clean + toxic).sum(), 1)
    # Lower bound of the Wilson score interval (z = 2) for the fraction of occurrences in toxic texts.
    lower_bound = (toxic + 2 - 2 * np.sqrt(toxic * clean / counts + 1)) / (counts + 4)
    selected = np.argsort(-lower_bound, kind="stable")[
        : min(max_buckets, np.count_nonzero(lower_bound > base_rate))
    ]
    lift = lower_bound[selected] - base_rate
    return buckets[selected], (lift / lift.max(initial=0.0)) ** 2


def _to_ngram_bags(texts: pa.Array, slot_by_bucket: np.ndarray) -> pa.Array:
    """Encode each text's selected n-grams as a feature index (`slot`) and a fraction of all its n-grams (`share`)."""
    selected, counts = [], np.zeros(len(texts))
    for text_idx, buckets in _hash_char_ngrams(texts):
        slots = slot_by_bucket.take(buckets)
        selected.append((text_idx[slots >= 0], slots[slots >= 0]))
        counts += np.bincount(text_idx, minlength=len(texts))
    text_idx, slots, pair_counts = _count_text_bucket_pairs(selected)
    bags = Ragged.of_sizes(
        slots.astype(np.int32), np.bincount(text_idx, minlength=len(texts))
    )
    return bags.to_arrow(
        slot=bags.values, share=(pair_counts / counts[text_idx]).astype(np.float32)
    )


def _flatten(
    bags: pa.Array | pa.ChunkedArray, labels: np.ndarray
) -> dict[str, np.ndarray]:
    slots, shares = (
        pc.struct_field(pc.list_flatten(bags), name).to_numpy()
        for name in ("slot", "share")
    )
    return {
        "sizes": pc.list_value_length(bags).to_numpy(),
        "slots": slots,
        "shares": shares,
        "labels": labels,
    }


def _error_sums(
    flat: dict[str, np.ndarray], log_odds: np.ndarray, bias: float
) -> np.ndarray:
    """Sum prediction errors under `log_odds` per slot, weighted by n-gram share, and append the unweighted total."""
    slots = flat["slots"].astype(np.intp)
    shares = flat["shares"]
    labels = flat["labels"]
    text_idx = np.repeat(np.arange(len(labels)), flat["sizes"])
    errors = (
        sigmoid(np.bincount(text_idx, shares * log_odds[slots], len(labels)) + bias)
        - labels
    )
    return np.append(
        np.bincount(slots, shares * errors[text_idx], len(log_odds)), errors.sum()
    )


@dataclass(frozen=True)
class _Examples:
    """A training set: its `rows` and `toxic` counts, and a function that computes its `_error_sums` for a model."""

    rows: int
    toxic: int
    error_sums: Callable[[np.ndarray, float], np.ndarray]

    @classmethod
    def collected(cls, bags: pa.ChunkedArray, labels: np.ndarray) -> "_Examples":
        return cls(
            len(labels), labels.sum(), partial(_error_sums, _flatten(bags, labels))
        )

    @classmethod
    def of_all(
        cls, features: DataFrame, bound: TrainingLimits, store: Store
    ) -> "_Examples":
        """Use every row of a materialized table. Above `bound`, bags stay distributed and only sums are collected."""
        n_rows, n_toxic, n_entries = features.selectExpr(
            "count(*)", "sum(label)", "coalesce(sum(size(bag)), 0)"
        ).first()
        if n_rows <= bound.documents and n_entries <= bound.features:
            table = features.toArrow().sort_by("draw")
            return cls.collected(table["bag"], table["label"].to_numpy())

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for flat in (
                _flatten(batch["bag"], batch["label"].to_numpy()) for batch in batches
            ):
                yield pa.record_batch(
                    {
                        name: [flat[name].astype(dtype).tobytes()]
                        for name, dtype in _FLAT_TYPES.items()
                    }
                )

        # Every epoch scans all bags, and raw bytes are much faster to read than nested lists.
        n_partitions = math.ceil((n_rows + n_entries) / _ENTRIES_PER_TASK)
        partitioned = features.repartition(n_partitions, "draw").sortWithinPartitions(
            "draw"
        )
        packed = store(
            partitioned.mapInArrow(
                pack, ", ".join(f"{name} binary" for name in _FLAT_TYPES)
            )
        ).coalesce(n_partitions)

        def compute_error_sums(log_odds: np.ndarray, bias: float) -> np.ndarray:
            def sum_errors(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                sums = np.zeros(len(log_odds) + 1)
                for row in (row for batch in batches for row in batch.to_pylist()):
                    flat = {
                        name: np.frombuffer(row[name], dtype)
                        for name, dtype in _FLAT_TYPES.items()
                    }
                    sums += _error_sums(flat, log_odds, bias)
                yield build_partial_sums_batch(sums)

            return merge_partial_sums(
                packed.mapInArrow(sum_errors, PARTIAL_SUMS),
                n_partitions,
                len(log_odds) + 1,
            )

        return cls(n_rows, n_toxic, compute_error_sums)


def _train(
    examples: _Examples, strengths: np.ndarray, training: Training
) -> list[np.ndarray]:
    """Fit embeddings, weights and biases by minimizing cross-entropy with full-batch Adam.

    Each embedding's update is scaled by its n-gram's strength. Otherwise the model would first overfit to spurious
    n-grams, which are far more numerous and often far more frequent than predictive ones. For the same reason,
    Adam's epsilon is as large as the largest gradient, so that small gradients produce small steps.
    """
    toxic_prior = (examples.toxic + 0.1) / (examples.rows + 1)
    vectors = np.zeros((len(strengths), training.dimensions))
    weights = np.random.default_rng(training.seed).normal(size=(training.dimensions, 2))
    biases = np.log([1 - toxic_prior, toxic_prior])
    parameters = [vectors, weights, biases]
    lr_scales = [strengths[:, None], 1.0, 0.01]
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    class_signs = np.array([-1.0, 1.0])
    for step in range(1, training.epochs + 1):
        weight_diff = weights @ class_signs
        slot_errors, total_error = np.split(
            examples.error_sums(vectors @ weight_diff, biases @ class_signs), [-1]
        )
        weight_gradient = np.outer(slot_errors @ vectors, class_signs)
        gradients = (
            np.outer(slot_errors, weight_diff),
            weight_gradient,
            total_error * class_signs,
        )
        for parameter, lr_scale, gradient, exp_avg, exp_avg_sq in zip(
            parameters, lr_scales, gradients, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.05 * (gradient**2 - exp_avg_sq)
            step_size = (
                training.learning_rate * np.sqrt(1 - 0.95**step) / (1 - 0.9**step)
            )
            rms = np.sqrt(exp_avg_sq)
            parameter -= (
                step_size
                * lr_scale
                * exp_avg
                / (rms + (lr_scale * rms).max(initial=1e-12))
            )
    return parameters


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: Training = Training()
) -> ToxicityModel:
    """Train on the texts in `docs` that `labels` marks as `toxic` (1) or not (0), within the limits of `training`.

    N-grams are counted and featurized on executors; only bags within `training.bound` are collected to the driver.
    Without labels, every text scores 0.1.
    """
    spark = docs.sparkSession
    with workspace(spark) as store:
        texts = store(
            select_labelled_texts(
                docs, labels, "toxic", None if training.every_row else training.bound
            )
        )
        buckets, strengths = _select_predictive_buckets(
            _count_ngrams_by_class(texts), training.subwords
        )
        slot_by_bucket = np.full(2**BUCKET_BITS, -1, np.int32)
        slot_by_bucket[buckets] = np.arange(len(buckets))
        slot_by_bucket_bc = spark.sparkContext.broadcast(slot_by_bucket)

        def featurize_batch(batch: pa.Array) -> pa.Array:
            return _to_ngram_bags(batch, slot_by_bucket_bc.value)

        featurize = text_udf(featurize_batch, "array<struct<slot: int, share: float>>")
        if training.every_row:
            features = store(
                texts.select("draw", "label", featurize("text").alias("bag"))
            )
            examples = _Examples.of_all(features, training.bound, store)
        else:
            examples = _Examples.collected(
                *collect_examples(texts, featurize, training.bound, store)
            )
        return ToxicityModel(buckets, *_train(examples, strengths, training))


def score_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` for every row, including duplicates and null ids, without a shuffle."""
    return classify(docs, model.score("text"), threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores below `threshold`, preserving all columns."""
    return docs.where(model.score("text") < threshold)
