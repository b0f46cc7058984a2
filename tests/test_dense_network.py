"""Tests that the dense network computes correct gradients and converges in a few passes using only training rows."""

from itertools import islice

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from slatewise.models import dense_network
from slatewise.models.dense_network import DenseNetwork, iter_training_rounds


def test_gradient_matches_finite_differences_of_log_loss():
    rng = np.random.default_rng(0)
    network = DenseNetwork(
        (3, 4, 2, 3), np.ones(3), np.full(3, 0.5), rng.normal(size=16 + 10 + 9)
    )
    inputs = rng.normal(size=(6, 3))
    labels = np.arange(6) % 3

    def compute_loss(delta):
        logits = network._replace(weights=network.weights + delta).outputs(inputs)[-1]
        return np.mean(
            np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(6), labels]
        )

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.identity(35)
    ]
    assert network.gradient(inputs, labels) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_training_round_takes_two_passes_and_does_not_fit_validation_rows(
    spark, monkeypatch
):
    passes, original_total = [], dense_network.total
    monkeypatch.setattr(
        dense_network, "total", lambda *args: passes.append(1) or original_total(*args)
    )
    monkeypatch.setattr(dense_network, "FEWEST_TASK_ROWS", 5_000)
    # Most rows are in the validation set, where the labels are inverted.
    df = spark.range(90_000, numPartitions=3).selectExpr(
        "array(double(hash(id)), double(hash(id, 1)), 7D) AS inputs",
        "id % 3 > 0 AS validates",
        "double((hash(id) > 0) != (id % 3 > 0)) AS label",
    )
    df = df.withColumn("features", array_to_vector("inputs"))
    *_, (network, error_counts, split_sizes) = islice(
        iter_training_rounds(df, [3, 32, 2], 20), 3
    )
    assert (
        list(split_sizes) == [30_000, 60_000]
        and error_counts[0] < 1_500
        and len(passes) == 1 + 3 * 2
    )
    assert network.predictor()(df).filter(
        "prediction != label"
    ).count() == pytest.approx(error_counts.sum(), abs=2)
