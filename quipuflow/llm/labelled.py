"""Size-limited training sets for the text classifiers."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, size, xxhash64

from quipuflow.llm.workspace import Store


@dataclass(frozen=True)
class TrainingLimits:
    """Training set limits: at most `documents` labelled rows and `features` feature entries in total.

    Rows are sampled by a hash of their id, so the sample is deterministic across runs and clusters.
    """

    documents: int = 20_000
    features: int = 6_000_000


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row is in `fold`, based on the CRC-32 of its `doc_id` string modulo `n_folds`."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def select_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: TrainingLimits | None
) -> DataFrame:
    """Return `draw` (the sampling hash), `label` and `text` for the deduplicated training documents.

    All labelled documents are selected if `limits` is None. Labels other than 0 and 1 are ignored, and
    conflicting labels resolve to 1.
    """
    valid_df = labels.select("doc_id", col(label_col).cast("int").alias("label")).where(
        "label IN (0, 1)"
    )
    hashed_df = (
        valid_df.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", xxhash64("doc_id"))
    )
    sample_df = (
        broadcast(hashed_df.orderBy("draw").limit(limits.documents))
        if limits
        else hashed_df.hint("shuffle_hash")
    )
    texts = docs.select("doc_id", "text").join(sample_df, "doc_id")
    return texts.groupBy("draw", "label").agg(F.max("text").alias("text"))


def collect_examples(
    texts: DataFrame,
    featurize: Callable[[str], Column],
    limits: TrainingLimits,
    store: Store,
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Collect feature lists and labels for the output of `select_labelled_texts`.

    Feature counts are checked first, so only the rows that fit within `limits` are collected.
    """
    examples = store(texts.select("draw", "label", featurize("text").alias("features")))
    sizes = (
        examples.select("draw", size("features").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    max_rows = int(
        np.searchsorted(np.cumsum(sizes["size"].to_numpy()), limits.features, "right")
    )
    if max_rows < len(sizes):
        examples = examples.where(col("draw") < sizes["draw"][max_rows].as_py())
    collected = examples.toArrow().sort_by("draw")
    return collected["features"], collected["label"].to_numpy()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def classify(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score >= threshold`, else 0) for every row."""
    scored_df = docs.select("doc_id", score.alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
