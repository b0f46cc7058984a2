"""A feed-forward classifier for dense inputs, trained by iterative parameter mixing (McDonald, Hall and Mann, 2010).

Rows are packed once. In each round, every task trains the network on its partition with mini-batch Adam, and the
weights are then averaged. An epoch over a large table thus takes thousands of steps, versus one for full-batch methods.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.models.packed import in_blocks, pack, packed_layout, total, unpack
from slatewise.models.stopping import VALIDATES
from slatewise.sources.folders import materialize

BATCH_SIZE = 256
LEARNING_RATE = 0.003
# Parameter averaging gains little when each task trains on fewer rows than this.
FEWEST_TASK_ROWS = 16_384

_BLOCK_ROWS = 4_096
_COLUMN_DTYPES = {"inputs": np.float32, "label": np.int32, VALIDATES: bool}
_ADAM_BETAS = (0.9, 0.999)
# Keeps the Adam moments of zero-gradient weights from decaying into the subnormal range, where arithmetic is slow.
_EPSILON = 1e-15

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _batch_to_numpy(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inputs, labels, is_validation = (
        unpack(batch[name], dtype) for name, dtype in _COLUMN_DTYPES.items()
    )
    return inputs.reshape(len(labels), -1), labels, is_validation


class DenseNetwork(NamedTuple):
    """A network with sigmoid hidden layers and a softmax output. Inputs are standardised by ``mean`` and ``scale``."""

    layers: tuple[int, ...]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def _matrices(self) -> list[np.ndarray]:
        """Return each layer's weight matrix, with one row per input and the biases in the last row."""
        offsets = np.cumsum(
            [(n_in + 1) * n_out for n_in, n_out in zip(self.layers, self.layers[1:])]
        )
        return [
            layer_weights.reshape(-1, n_out)
            for layer_weights, n_out in zip(
                np.split(self.weights, offsets), self.layers[1:]
            )
        ]

    def outputs(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return the standardised inputs, each hidden layer's activations and the logits."""
        (*hidden_layers, output_layer), activations = self._matrices(), [
            (inputs - self.mean) * self.scale
        ]
        for matrix in hidden_layers:
            activations.append(
                0.5 + 0.5 * np.tanh(0.5 * (activations[-1] @ matrix[:-1] + matrix[-1]))
            )
        return [*activations, activations[-1] @ output_layer[:-1] + output_layer[-1]]

    def classes(self, inputs: np.ndarray) -> np.ndarray:
        return self.outputs(inputs)[-1].argmax(axis=1)

    def gradient(self, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss with respect to ``weights``."""
        *activations, logits = self.outputs(inputs)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradients = []
        error = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True)
            - (labels[:, None] == np.arange(self.layers[-1]))
        ) / len(labels)
        for matrix, layer_input in zip(self._matrices()[::-1], activations[::-1]):
            gradients = [(layer_input.T @ error).ravel(), error.sum(axis=0), *gradients]
            if layer_input is not activations[0]:
                error = error @ matrix[:-1].T * layer_input * (1 - layer_input)
        return np.concatenate(gradients)

    def predictor(self) -> Callable[[DataFrame], DataFrame]:
        """Return a function that adds the top-scoring class as ``prediction`` to a DataFrame with ``features``."""

        def predict(inputs: pa.Array) -> pa.Array:
            return pa.array(
                self.classes(unpack(inputs, np.float32).reshape(-1, self.layers[0]))
            )

        prediction = F.arrow_udf(predict, "bigint")(
            vector_to_array("features", "float32")
        )
        return lambda rows: rows.withColumn("prediction", prediction)


def _init_network(rows: DataFrame, layers: tuple[int, ...], seed: int) -> DenseNetwork:
    """Create a network with random weights and standardisation statistics computed from ``rows``."""
    # Shifting by an arbitrary row keeps the variance numerically stable, and exactly 0 for a constant input.
    shift = np.frombuffer(rows.first().inputs, np.float32)[: layers[0]].astype(float)

    def accumulate_moments(sums: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for batch in batches:
            for (inputs,) in in_blocks(_BLOCK_ROWS, _batch_to_numpy(batch)[0]):
                shifted = inputs - shift
                sums += [
                    np.full(len(shift), len(shifted)),
                    shifted.sum(axis=0),
                    np.square(shifted).sum(axis=0),
                ]

    n, shifted_sum, shifted_sum_sq = total(rows, accumulate_moments, 3, layers[0])
    stddev = np.sqrt(
        np.maximum(shifted_sum_sq - shifted_sum**2 / n, 0) / np.maximum(n - 1, 1)
    )
    scale = 1 / np.where(stddev > 0, stddev, np.inf)
    rng = np.random.default_rng(seed % 2**64)
    weights = [
        rng.uniform(-2.4, 2.4, (n_in + 1) * n_out) / n_in**0.5
        for n_in, n_out in zip(layers, layers[1:])
    ]
    arrays = shift + shifted_sum / n, scale, np.concatenate(weights)
    return DenseNetwork(layers, *[values.astype(np.float32) for values in arrays])


def _train_round(
    rows: DataFrame, network: DenseNetwork, n_epochs: int, seed: Sequence[int]
) -> DenseNetwork:
    def train_partition(sums: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        local_network = network._replace(weights=network.weights.copy())
        rng = np.random.default_rng(seed)
        n_steps = 0
        weights, (first_moment, second_moment) = local_network.weights, np.zeros(
            (2, len(local_network.weights)), np.float32
        )
        for inputs, labels, is_validation in map(_batch_to_numpy, batches):
            train_indices = np.flatnonzero(~is_validation)
            sums[-1] += len(train_indices)
            order = np.concatenate(
                [rng.permutation(train_indices) for _ in range(n_epochs)]
            )
            for minibatch in (
                np.array_split(order, math.ceil(len(order) / BATCH_SIZE))
                if len(order)
                else ()
            ):
                gradient = (
                    local_network.gradient(inputs[minibatch], labels[minibatch])
                    + _EPSILON
                )
                n_steps = n_steps + 1
                for moment, beta, value in zip(
                    (first_moment, second_moment),
                    _ADAM_BETAS,
                    (gradient, np.square(gradient)),
                ):
                    moment += (1 - beta) / (1 - beta**n_steps) * (value - moment)
                weights -= (
                    LEARNING_RATE * first_moment / (np.sqrt(second_moment) + 1e-8)
                )
        sums[:-1] = sums[-1] * weights.astype(float)

    sums = total(rows, train_partition, len(network.weights) + 1)
    return network._replace(weights=(sums[:-1] / sums[-1]).astype(np.float32))


def _evaluate_network(rows: DataFrame, network: DenseNetwork) -> np.ndarray:
    def accumulate_errors(sums: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for batch in batches:
            for inputs, labels, is_validation in in_blocks(
                _BLOCK_ROWS, *_batch_to_numpy(batch)
            ):
                sums += [
                    np.bincount(is_validation, network.classes(inputs) != labels, 2),
                    np.bincount(is_validation, None, 2),
                ]

    return total(rows, accumulate_errors, 2, 2)


def iter_training_rounds(
    train_df: DataFrame, layers: Sequence[int], min_steps: int, seed: int = 0
) -> Iterator[tuple]:
    """Train to predict ``label`` from ``features``, in rounds of at least one epoch and at least ``min_steps`` steps.

    Each round yields the network, the misclassification counts and the row counts; both counts are (training,
    validation) pairs. The training split must not be empty.
    """

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack(dict(zip(_COLUMN_DTYPES, _batch_to_numpy(batch))))
            for batch in filter(len, batches)
        )

    unpacked_df = train_df.select(
        vector_to_array("features", "float32").alias("inputs"), "label", VALIDATES
    )
    packed_df = materialize(
        unpacked_df.mapInArrow(repack, packed_layout(_COLUMN_DTYPES))
    )
    network = _init_network(packed_df, tuple(layers), seed)
    n_rows = train_df.filter(~F.col(VALIDATES)).count()
    shards_df = packed_df.coalesce(math.ceil(n_rows / FEWEST_TASK_ROWS))
    n_epochs = math.ceil(min_steps * BATCH_SIZE / n_rows)
    for round_index in count():
        network = _train_round(
            shards_df, network, n_epochs, [seed % 2**64, round_index]
        )
        yield network, *_evaluate_network(packed_df, network)
