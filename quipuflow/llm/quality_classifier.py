"""Text quality classifier using NBSVM, a support vector machine on naive Bayes features (Wang and Manning, 2012).

N-gram indicators are scaled by their log-count ratio between the classes, and a linear hinge-loss model is
fitted to them by dual coordinate descent (Hsieh et al., 2008). Features include both word and word-shape n-grams,
because low-quality text differs from prose less in vocabulary than in capitalisation, symbols and repetition.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from quipuflow.llm.labelled import (
    TrainingLimits,
    classify,
    collect_examples,
    select_labelled_texts,
    sigmoid,
)
from quipuflow.llm.ragged import Ragged
from quipuflow.llm.words import AS_WRITTEN, Words, mix64, shingles, text_udf
from quipuflow.llm.workspace import workspace

THRESHOLD = 0.3
BUCKET_BITS = 20
WORD_GRAMS, SHAPE_GRAMS = (1, 2), (1, 2, 3)
# Every nth example is held out from training to calibrate margins into probabilities.
CALIBRATION_STRIDE = 5

# Byte-to-shape lookup: lowercase and non-ASCII map to "a", uppercase to "A", digits to "0". Punctuation is unchanged.
_BYTE_SHAPES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. `cost` weights the hinge loss, and n-grams in fewer than `min_documents` texts are ignored."""

    cost: float = 1.0
    smoothing: float = 1.0
    min_documents: int = 3
    max_epochs: int = 30
    tolerance: float = 0.1
    seed: int = 0
    bound: TrainingLimits = TrainingLimits()


def _ngram_indicators(texts: pa.Array) -> Ragged:
    """Return the hash buckets of each text's distinct n-grams.

    Binary indicators cannot represent counts, so shortness and bigram repetition are encoded as one token per level.
    """
    words = Words.of(texts, AS_WRITTEN)
    word_hashes = words.fingerprints()
    first_shapes = _BYTE_SHAPES[words.data[words.starts]]
    last_shapes = _BYTE_SHAPES[words.data[words.ends - 1]]
    shape_hashes = Ragged(
        mix64(first_shapes << 16 | last_shapes << 8 | word_hashes.changes()),
        words.offsets,
    )
    features = [shingles(word_hashes, n) for n in WORD_GRAMS] + [
        shingles(shape_hashes, n) for n in SHAPE_GRAMS
    ]
    bigrams = features[WORD_GRAMS.index(2)]
    shortness = np.maximum(32 - 4 * np.log2(1 + word_hashes.sizes), 0)
    repetition = (
        32 * (bigrams.sizes - bigrams.distinct().sizes) / np.maximum(bigrams.sizes, 1)
    )
    for feature_id, levels in enumerate([shortness, repetition], start=1):
        tokens = Ragged.ranges(feature_id << 32, levels.astype(np.int64))
        features.append(Ragged(mix64(tokens.values.view(np.uint64)), tokens.offsets))

    keys = [
        ngrams.rows << BUCKET_BITS
        | (ngrams.values >> (64 - BUCKET_BITS)).view(np.int64)
        for ngrams in features
    ]
    buckets = Ragged.of_sizes(
        np.sort(np.concatenate(keys)) & (2**BUCKET_BITS - 1),
        sum(f.sizes for f in features),
    )
    return buckets.where(buckets.changes())


def _margins(ngrams: Ragged, ratios: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the dot product of `weights` with each text's scaled, L2-normalised indicator vector."""
    scaled = ratios[ngrams.values]
    return ngrams.sums(scaled * weights[ngrams.values]) / np.sqrt(
        ngrams.sums(scaled**2) + 1e-12
    )


@dataclass(frozen=True)
class QualityModel:
    """Log-count `ratios` and `weights` per hash bucket, plus a linear calibration from margin to log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null text is scored as an empty string."""
        broadcast_params = SparkSession.active().sparkContext.broadcast(
            (self.ratios, self.weights)
        )
        slope, intercept = self.slope, self.intercept

        def score_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    slope * _margins(_ngram_indicators(texts), *broadcast_params.value)
                    + intercept
                )
            )

        return text_udf(score_quality, "double")(text)


def log_count_ratios(
    ngrams: Ragged, signs: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Return each bucket's log ratio of document frequency in high-quality (sign 1) to low-quality (-1) texts."""
    entry_signs = np.repeat(signs.astype(np.int8), ngrams.sizes)
    pos, neg = (
        np.bincount(ngrams.values[entry_signs == sign], minlength=2**BUCKET_BITS)
        for sign in (1, -1)
    )
    n_pos, n_neg = (np.count_nonzero(signs == sign) + 1 for sign in (1, -1))
    prior = 2 * training.smoothing / min(n_pos, n_neg)
    ratios = np.log((pos / n_pos + prior) / (neg / n_neg + prior))
    return np.where(pos + neg >= training.min_documents, ratios, 0).astype(np.float32)


def dual_coordinate_descent(
    ngrams: Ragged, signs: np.ndarray, ratios: np.ndarray, training: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit the hinge-loss model and return its weights and bias. Examples with sign 0 are skipped."""
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(signs))
    rng = np.random.default_rng(training.seed)
    for _ in range(training.max_epochs):
        max_violation = 0.0
        for row in rng.permutation(np.flatnonzero(signs)).tolist():
            buckets = ngrams[row].astype(np.intp)
            features = ratios[buckets].astype(np.float64)
            features /= np.sqrt(features @ features + 1e-12)
            gradient = signs[row] * (weights[buckets] @ features + bias) - 1
            dual = min(
                max(duals[row] - gradient / (features @ features + 1), 0.0),
                training.cost,
            )
            if delta := (dual - duals[row]) * signs[row]:
                weights[buckets] += delta * features
                bias, duals[row], max_violation = (
                    bias + delta,
                    dual,
                    max(max_violation, abs(gradient)),
                )
        if max_violation < training.tolerance:
            break
    return weights.astype(np.float32), float(bias)


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic slope and intercept (Platt, 1999), weakly regularised towards 3 and 0 for small samples."""
    prior = np.array([3.0, 0.0])
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # Using an upper bound on the Hessian guarantees that every step reduces the loss.
    coefs = prior.copy()
    hessian_bound = inputs.T @ inputs / 4 + np.eye(2)
    for _ in range(500):
        coefs -= np.linalg.solve(
            hessian_bound, inputs.T @ (sigmoid(inputs @ coefs) - labels) + coefs - prior
        )
    return coefs


def _fit(ngrams: Ragged, labels: np.ndarray, training: TrainingConfig) -> QualityModel:
    is_holdout = np.arange(len(labels)) % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
    signs = np.where(is_holdout, 0, 2 * labels - 1)
    ratios = log_count_ratios(ngrams, signs, training)
    weights, bias = dual_coordinate_descent(ngrams, signs, ratios, training)
    margins = (
        _margins(ngrams.where(np.repeat(is_holdout, ngrams.sizes)), ratios, weights)
        + bias
    )
    slope, intercept = _calibrate(margins[is_holdout], labels[is_holdout]).tolist()
    return QualityModel(ratios, weights, slope, intercept + slope * bias)


def fit_quality(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the `docs` whose `quality` in `labels` is 1 or 0, subject to the limits in `training.bound`.

    N-grams are extracted on the executors, and only the size-limited feature lists are collected to the driver.
    With no labels, every text scores 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return _ngram_indicators(texts).to_arrow().cast(pa.list_(pa.int32()))

    with workspace(docs.sparkSession) as store:
        texts = select_labelled_texts(docs, labels, "quality", training.bound)
        ngrams, train_labels = collect_examples(
            texts, text_udf(extract_features, "array<int>"), training.bound, store
        )
    return _fit(Ragged.from_arrow(ngrams), train_labels, training)


def score_documents(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` for every row, including duplicates and null ids, without a shuffle."""
    return classify(docs, model.score("text"), threshold)
