"""Data-parallel training and scoring of small classifiers.

MLlib's perceptron supports neither ReLU units nor convolutions. Here the examples are hash-partitioned
by key into shards of a configured size. In each Spark job, every shard takes Adam steps from the same weights,
and the results are averaged (local SGD; McMahan et al., 2017). Only weights are collected, and results
do not depend on the number of cores or the input partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, pmod, xxhash64

from quipuflow.functions.vectors import from_matrix, to_matrix
from quipuflow.operators.networks import Network, as_layers, initial_weights
from quipuflow.operators.splits import DEFAULT_SEED
from quipuflow.operators.sums import (
    PARTIAL_SUMS,
    merge_partial_sums,
    build_partial_sums_batch,
)
from quipuflow.staging import create_local_dataframe, materialize

# Above this many shards, a task trains several shards sequentially.
MAX_TASKS = 8_192
_MOMENTUM_DECAY = 0.9
_SCALE_DECAY = 0.999
_EPSILON = 1e-8


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. An epoch is one pass over all examples."""

    max_epochs: int
    batch_size: int
    learning_rate: float
    # Small shards run several epochs in one job, until they have taken this many steps.
    steps_per_job: int = 1
    # Early stopping threshold: stop once a job reduces the mean loss by less than this.
    least_gain: float = -math.inf
    # Approximate maximum number of examples per shard.
    shard_rows: int = 4_000
    # Inputs are clipped to this magnitude in training and scoring. Without clipping, extreme values can overflow.
    input_bound: float = math.inf


@dataclass(frozen=True)
class Classifier:
    """A network with its weights and input bound, and the mean cross-entropy and accuracy of each training epoch."""

    network: Network
    weights: np.ndarray
    input_bound: float
    epochs: tuple[tuple[float, float], ...] = ()

    def probabilities(self, inputs: Column) -> Column:
        """Predict an array of class probabilities from an array of input features."""
        network = self.network
        layers = as_layers(self.network, self.weights)
        bound = self.input_bound

        @arrow_udf("array<double>")
        def class_probabilities(batch: pa.Array) -> pa.Array:
            # Round because the floating-point error of a matrix product depends on the row's position in its batch.
            return from_matrix(
                network.run(layers, _clip_inputs(batch, network, bound))[0].round(10)
            )

        return class_probabilities(inputs)

    def history(self, spark: SparkSession) -> DataFrame:
        """Return the training `loss` and `accuracy` of each `epoch`."""
        rows = [(epoch, *metrics) for epoch, metrics in enumerate(self.epochs, start=1)]
        return create_local_dataframe(
            spark, "epoch int, loss double, accuracy double", rows
        )

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the weights and input bound to a single-row DataFrame."""
        return create_local_dataframe(
            spark,
            "weights array<double>, input_bound double",
            [(self.weights.tolist(), self.input_bound)],
        )

    @classmethod
    def from_weight_table(cls, network: Network, weights_df: DataFrame) -> "Classifier":
        """Load a classifier from the output of `weight_table`."""
        weights, input_bound = weights_df.select("weights", "input_bound").first()
        return cls(network, np.array(weights), input_bound)


def _clip_inputs(
    inputs: pa.Array | pa.ChunkedArray, network: Network, bound: float
) -> np.ndarray:
    numeric, categorical = np.hsplit(to_matrix(inputs), [network.inputs])
    return np.hstack([np.nan_to_num(numeric).clip(-bound, bound), categorical])


def train(
    train_df: DataFrame,
    key: str,
    network: Network,
    schedule: TrainingConfig,
    seed: int = DEFAULT_SEED,
) -> Classifier:
    """Fit `network` on all rows, using the `inputs` (feature array) and `label` (zero-based class index) columns."""
    weights = initial_weights(network, seed)
    num_rows = train_df.count()
    if not num_rows:
        return Classifier(network, weights, schedule.input_bound)
    num_shards = math.ceil(num_rows / schedule.shard_rows)
    num_tasks = min(num_shards, MAX_TASKS)
    shards_df = materialize(
        train_df.withColumn("shard", pmod(xxhash64(key), num_shards))
        .repartitionById(num_tasks, (col("shard") % num_tasks).cast("int"))
        .sortWithinPartitions("shard", key)
        .select("shard", "inputs", "label")
    )
    steps_per_epoch = math.ceil(num_rows / num_shards / schedule.batch_size)
    epochs_per_job = math.ceil(schedule.steps_per_job / steps_per_epoch)

    # The weights, and Adam's first and second moment estimates of their gradients.
    state = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])
    history, improvement = [], math.inf
    while len(history) < schedule.max_epochs and improvement >= schedule.least_gain:
        epochs = range(
            len(history), min(len(history) + epochs_per_job, schedule.max_epochs)
        )
        spec = _ShardTrainingSpec(
            network, schedule, state, epochs, len(history) * steps_per_epoch, seed
        )
        mean = (
            merge_partial_sums(
                shards_df.mapInArrow(spec.teach, PARTIAL_SUMS), num_tasks, state.size
            )
            / num_rows
        )
        state, metrics = mean[: state.size].reshape(state.shape), mean[
            state.size :
        ].reshape(-1, 2)
        improvement = (history[-1][0] if history else math.inf) - metrics[-1, 0]
        history += map(tuple, metrics.tolist())
    return Classifier(network, state[0], schedule.input_bound, tuple(history))


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by `shard` into one table per shard."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(
                np.diff(batch["shard"].to_numpy(), prepend=-1)
            ).tolist()
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    return (
        pa.Table.from_batches(shard)
        for _, shard in groupby(split_batches(), lambda chunk: chunk["shard"][0])
    )


@dataclass(frozen=True)
class _ShardTrainingSpec:
    """The training configuration and initial state shared by all shards in one Spark job."""

    network: Network
    schedule: TrainingConfig
    state: np.ndarray
    epochs: range
    steps_taken: int
    seed: int

    def teach(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Train on each shard in a partition and sum the results."""
        zeros = np.zeros(self.state.size + 2 * len(self.epochs))
        yield build_partial_sums_batch(
            sum(map(self._teach_shard, _iter_shards(batches)), zeros)
        )

    def _teach_shard(self, shard: pa.Table) -> np.ndarray:
        """Return the trained state weighted by shard size, then each epoch's total loss and correct predictions."""
        inputs = _clip_inputs(shard["inputs"], self.network, self.schedule.input_bound)
        labels = shard["label"].to_numpy()
        state = self.state.copy()
        step = self.steps_taken
        metrics = np.zeros((len(self.epochs), 2))
        layers = as_layers(self.network, state[0])
        for epoch, epoch_metrics in zip(self.epochs, metrics):
            order = np.random.default_rng([self.seed, epoch]).permutation(len(labels))
            for batch_idx in np.split(
                order,
                range(self.schedule.batch_size, len(order), self.schedule.batch_size),
            ):
                output, backward = self.network.run(layers, inputs[batch_idx])
                target_idx = np.arange(len(batch_idx)), labels[batch_idx]
                epoch_metrics += (
                    -np.log(output[target_idx] + 1e-12).sum(),
                    (output.argmax(axis=1) == labels[batch_idx]).sum(),
                )
                output[target_idx] -= 1
                step += 1
                self._adam_step(
                    state,
                    np.concatenate(
                        backward(output / self.schedule.batch_size)[1:], axis=None
                    ),
                    step,
                )
        return np.append(state * len(labels), metrics)

    def _adam_step(self, state: np.ndarray, gradient: np.ndarray, step: int) -> None:
        weights, first_moment, second_moment = state
        # Clip the gradient norm to 1 so that a single outlier cannot destabilize training.
        gradient /= max(math.sqrt(gradient @ gradient), 1.0)
        first_moment += (1 - _MOMENTUM_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SCALE_DECAY) * (gradient * gradient - second_moment)
        step_size = (
            self.schedule.learning_rate
            * math.sqrt(1 - _SCALE_DECAY**step)
            / (1 - _MOMENTUM_DECAY**step)
        )
        weights -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
