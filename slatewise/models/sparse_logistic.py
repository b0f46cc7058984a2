"""Logistic regression on indicator features, with distributed coefficients to support vocabularies of any size.

MLlib keeps the coefficients, plus about twenty vectors of the same length, on the driver. Here each such vector is a
column of a table with one row per feature block. Each shard of examples fetches its coefficients through a join, once
per feature regardless of frequency, and returns a partial gradient. Vector-free L-BFGS (Chen, Wang and Zhou, 2014)
needs only the vectors' inner products, so the driver collects a small fixed-size matrix and returns a few scalars.

Each pass adds a new table. The tables are co-partitioned, so earlier ones are never reshuffled or rewritten.
They are stored as RDDs because planning a query over twenty cached DataFrames takes longer than running a pass.
"""

import logging
import math
import sys
from collections import deque
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from slatewise.functions.numeric import coalesce_zero, sigmoid
from slatewise.models.scoring import cached
from slatewise.models.sparse_network import shard_examples
from slatewise.operators.frames import join_lookup, repartition_for_parallelism
from slatewise.sources.folders import RollingCheckpoint, materialize, materialize_result

INTERCEPT = "(intercept)"
TOLERANCE = 1e-6
MAX_PASSES = 500

_MEMORY = 20
_SUFFICIENT_DECREASE = 1e-4
_BLOCK_FEATURES = 4_096
_BLOCKS_PER_TASK = 64
_HISTORY_COLUMNS = ("coefficient", "gradient")
_DERIVATIVE_COLUMNS = ("gradient", "curvature", "loss")

_log = logging.getLogger(__name__)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _features_with_intercept(feature_names: Column | str) -> Column:
    return F.array_union(
        F.array_compact(F.coalesce(feature_names, F.array())), F.array(F.lit(INTERCEPT))
    )


def _compute_shard_derivatives(examples: pa.Table, supplied: pa.Table) -> pa.Table:
    """Compute the gradient and Hessian diagonal of a shard's log loss. The loss itself is stored in the first row."""
    indicators = examples["indicators"].combine_chunks()
    features = supplied["feature"]
    row_indices = indicators.value_parent_indices().to_numpy()
    col_indices = pc.index_in(indicators.flatten(), features).to_numpy()
    positives = examples["positives"].to_numpy()
    counts = examples["n_rows"].to_numpy()
    margin = np.bincount(row_indices, supplied["coefficient"].to_numpy()[col_indices])
    prob = (1 + np.tanh(margin / 2)) / 2
    loss = np.zeros(len(features))
    loss[0] = counts @ np.logaddexp(0, margin) - positives @ margin
    derivatives = [
        np.bincount(col_indices, values[row_indices])
        for values in (counts * prob - positives, counts * prob * (1 - prob))
    ]
    return pa.table(
        [features, supplied["coefficient"], *derivatives, loss],
        ["feature", "coefficient", *_DERIVATIVE_COLUMNS],
    )


def _partition_blocks(blocks_df: DataFrame, pass_index: int, n_partitions: int) -> RDD:
    """Persist ``_pack_feature_blocks`` output as an RDD keyed by block, co-partitioned for equal ``n_partitions``."""

    def to_key_value(row: Row) -> tuple[int, tuple[int, dict]]:
        arrays = {
            name: values if name == "feature" else np.array(values)
            for name, values in row.asDict().items()
        }
        return row.block, (pass_index, arrays)

    return (
        blocks_df.rdd.map(to_key_value)
        .partitionBy(n_partitions)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def _cogroup_blocks(block_rdds: Sequence[RDD]) -> RDD:
    """Cogroup the RDDs by block and return each block's columns from every RDD, oldest pass first."""
    grouped_rdd = reduce(RDD.union, block_rdds).groupByKey(
        block_rdds[0].getNumPartitions()
    )
    return grouped_rdd.values().map(
        lambda entries: [arrays for _, arrays in sorted(entries)]
    )


def _stack_history(points: Sequence[dict]) -> list[np.ndarray]:
    return [
        np.column_stack([point[name] for point in points]) for name in _HISTORY_COLUMNS
    ]


def _partial_inner_products(points: Sequence[dict]) -> np.ndarray:
    """Return a block's flattened Gram matrix of past steps, gradient differences and latest gradient, then its loss.

    Each feature is scaled to unit curvature (diagonal preconditioning), so rare and frequent features converge alike.
    """
    (coefficients, gradients), sqrt_curvature = (
        _stack_history(points),
        np.sqrt(points[-1]["curvature"])[:, None],
    )
    basis = np.hstack(
        [
            np.diff(coefficients) * sqrt_curvature,
            np.diff(gradients) / sqrt_curvature,
            gradients[:, -1:] / sqrt_curvature,
        ]
    )
    return np.append(basis.T @ basis, points[-1]["loss"])


def _compute_inner_products_and_loss(points: Sequence[RDD]) -> tuple[np.ndarray, float]:
    *inner_products, loss = _cogroup_blocks(points).map(_partial_inner_products).sum()
    return np.reshape(inner_products, (math.isqrt(len(inner_products)), -1)), loss


def _lbfgs_direction(gram: np.ndarray) -> np.ndarray:
    """Run the L-BFGS two-loop recursion on a Gram matrix and return the search direction as basis coefficients."""
    n_steps = len(gram) // 2
    pairs = [
        (s_idx, n_steps + s_idx)
        for s_idx in range(n_steps)
        if gram[s_idx, n_steps + s_idx] > 0
    ]
    direction = -np.identity(len(gram))[-1]
    alphas = {}
    for s_idx, y_idx in reversed(pairs):
        alphas[s_idx] = gram[s_idx] @ direction / gram[s_idx, y_idx]
        direction[y_idx] -= alphas[s_idx]
    for s_idx, y_idx in pairs[-1:]:
        direction *= gram[s_idx, y_idx] / gram[y_idx, y_idx]
    for s_idx, y_idx in pairs:
        direction[s_idx] += alphas[s_idx] - gram[y_idx] @ direction / gram[s_idx, y_idx]
    return direction


def _build_coefficient_table(
    names_rdd: RDD,
    points: Sequence[RDD],
    coefficient_fn: Callable[[Sequence[dict]], np.ndarray],
) -> DataFrame:
    """Build a (feature, coefficient) DataFrame by applying ``coefficient_fn`` to each block's history of iterates."""
    blocks_rdd = _cogroup_blocks([names_rdd, *points]).map(
        lambda block: (block[0]["feature"], coefficient_fn(block[1:]).tolist())
    )
    blocks_df = blocks_rdd.toDF("feature array<string>, coefficient array<double>")
    return blocks_df.select(F.inline(F.arrays_zip("feature", "coefficient")))


def _apply_step(points: Sequence[dict], factors: np.ndarray) -> np.ndarray:
    """Return a block's latest coefficients plus the linear combination of basis vectors given by ``factors``."""

    def to_point_weights(diff_weights: np.ndarray, last_weight: float) -> np.ndarray:
        return np.append(0, diff_weights) - np.append(diff_weights, -last_weight)

    (coefficients, gradients), (step_factors, grad_diff_factors) = _stack_history(
        points
    ), np.split(factors[:-1], 2)
    return (
        coefficients @ to_point_weights(step_factors, 1.0)
        + gradients
        @ to_point_weights(grad_diff_factors, factors[-1])
        / points[-1]["curvature"]
    )


def _evaluate_objective(
    coefficients_df: DataFrame, shards_df: DataFrame, shard_features_df: DataFrame
) -> DataFrame:
    """Return each feature's coefficient, its contribution to the regularised loss, and the derivatives of that loss."""
    shard_coefficients_df = repartition_for_parallelism(
        shard_features_df.join(coefficients_df, "feature"), "shard"
    )
    schema = f"feature string, coefficient double, {', '.join(f'{name} double' for name in _DERIVATIVE_COLUMNS)}"
    partials_df = (
        shards_df.groupBy("shard")
        .cogroup(shard_coefficients_df.groupBy("shard"))
        .applyInArrow(_compute_shard_derivatives, schema)
    )
    sums = [F.sum(name).alias(name) for name in _DERIVATIVE_COLUMNS]
    totals_df = partials_df.groupBy("feature").agg(
        F.max("coefficient").alias("coefficient"), *sums
    )
    penalty = (F.col("feature") != INTERCEPT).cast("double")
    coefficient = F.col("coefficient")
    penalty_terms = {
        "gradient": penalty * coefficient,
        "curvature": 1,
        "loss": penalty * coefficient * coefficient / 2,
    }
    return totals_df.withColumns(
        {name: F.col(name) + term for name, term in penalty_terms.items()}
    )


def _pack_feature_blocks(rows: DataFrame, n_blocks: int, *sum_cols: str) -> DataFrame:
    """Hash features into blocks, summing ``sum_cols`` and collecting other columns into arrays sorted by feature."""
    array_cols = rows.drop("feature", *sum_cols).columns
    entries = F.sort_array(F.collect_list(F.struct("feature", *array_cols))).alias(
        "entries"
    )
    grouped = rows.groupBy(F.pmod(F.hash("feature"), F.lit(n_blocks)).alias("block"))
    packed_df = grouped.agg(entries, *[F.sum(name).alias(name) for name in sum_cols])
    return packed_df.select(
        "block", *[f"entries.{name}" for name in ("feature", *array_cols)], *sum_cols
    )


def _minimise_loss(examples: DataFrame, tolerance: float, max_passes: int) -> DataFrame:
    agg_exprs = (
        coalesce_zero(F.sum("positives")),
        coalesce_zero(F.sum("n_rows")),
        F.max(F.size("indicators")),
    )
    positives, n_rows, max_active_features = examples.agg(*agg_exprs).first()
    # The alias creates a new attribute, which avoids an ambiguous column reference in the cogroup with the examples.
    shard_features_df = materialize(
        examples.selectExpr(
            "shard AS shard", "explode(indicators) AS feature"
        ).distinct()
    )
    log_odds = math.log((positives + 0.5) / (n_rows - positives + 0.5))
    initial_coefficient = F.when(F.col("feature") != INTERCEPT, 0.0).otherwise(log_odds)
    if positives in (0, n_rows):
        return shard_features_df.select(
            "feature", initial_coefficient.alias("coefficient")
        ).distinct()

    features_df = materialize(shard_features_df.select("feature").distinct())
    n_blocks = math.ceil(features_df.count() / _BLOCK_FEATURES)
    n_cores = shard_features_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(min(n_blocks, n_cores), math.ceil(n_blocks / _BLOCKS_PER_TASK))
    # Ring buffer: the first checkpoint never backs an iterate in the history, so it can store the next candidate.
    checkpoints = deque(RollingCheckpoint() for _ in range(_MEMORY + 2))
    with cached(
        repartition_for_parallelism(examples, "shard")
    ) as shards_df, ExitStack() as exit_stack:

        def persist_blocks(blocks_df: DataFrame, pass_index: int) -> RDD:
            exit_stack.callback(
                (
                    blocks_rdd := _partition_blocks(blocks_df, pass_index, n_partitions)
                ).unpersist
            )
            return blocks_rdd

        def evaluate_point(coefficients_df: DataFrame, pass_index: int) -> RDD:
            blocks_df = _pack_feature_blocks(
                _evaluate_objective(coefficients_df, shards_df, shard_features_df),
                n_blocks,
                "loss",
            )
            return persist_blocks(
                checkpoints[0].store(blocks_df.drop("feature")), pass_index
            )

        names_rdd = persist_blocks(_pack_feature_blocks(features_df, n_blocks), -1)
        points = [
            evaluate_point(
                features_df.withColumn("coefficient", initial_coefficient), 0
            )
        ]
        checkpoints.rotate()
        # All of an example's features are updated at once, so divide the first step by the most any example has.
        (gram, loss), step_size = (
            _compute_inner_products_and_loss(points),
            1 / max_active_features,
        )
        for pass_index in range(1, max_passes + 1):
            if gram[-1, -1] <= tolerance * loss:
                break
            factors = step_size * _lbfgs_direction(gram)
            candidate = evaluate_point(
                _build_coefficient_table(
                    names_rdd, points, partial(_apply_step, factors=factors)
                ),
                pass_index,
            )
            candidate_stats = _compute_inner_products_and_loss(
                [*points[-_MEMORY:], candidate]
            )
            if candidate_stats[1] <= loss + _SUFFICIENT_DECREASE * gram[-1] @ factors:
                for evicted in points[:-_MEMORY]:
                    evicted.unpersist()
                points, (gram, loss), step_size = (
                    [*points[-_MEMORY:], candidate],
                    candidate_stats,
                    1.0,
                )
                checkpoints.rotate()
            else:
                candidate.unpersist()
                step_size /= 2
        else:
            _log.warning(
                "The logistic model has not converged after %d passes", max_passes
            )
        return materialize(
            _build_coefficient_table(
                names_rdd, points[-1:], lambda latest: latest[0]["coefficient"]
            )
        )


@dataclass(frozen=True)
class SparseLogistic:
    """A logistic model with one (feature, coefficient) row for each training feature and for the ``INTERCEPT``."""

    coefficients: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_names: Column | str,
        tolerance: float = TOLERANCE,
        max_passes: int = MAX_PASSES,
    ) -> "SparseLogistic":
        """Minimise the total log loss of ``label`` plus half the squared coefficients, excluding the intercept.

        ``feature_names`` is an array of each row's features; nulls and duplicates are ignored. Training converges when
        the squared gradient norm, with each term divided by its curvature, is at most ``tolerance`` times the loss.
        If the data contains only one class, only the intercept is fitted.
        """

        def fit_coefficients() -> DataFrame:
            counts = F.sum("label").alias("positives"), F.count("*").alias("n_rows")
            examples_df = train_df.groupBy(
                _features_with_intercept(feature_names).alias("indicators")
            ).agg(*counts)
            return _minimise_loss(
                shard_examples(examples_df, ["indicators"]).drop("place"),
                tolerance,
                max_passes,
            )

        return cls(materialize_result(train_df.sparkSession, fit_coefficients))

    def score(self, rows: DataFrame, feature_names: Column | str) -> DataFrame:
        """Add the ``probability`` of label 1. Unseen features are ignored; identical arrays get identical scores."""
        with_features_df = rows.withColumn(
            "_names", _features_with_intercept(feature_names)
        )
        exploded_df = (
            with_features_df.select("_names")
            .distinct()
            .withColumn("feature", F.explode("_names"))
        )
        probability = sigmoid(coalesce_zero(F.sum("coefficient"))).alias("probability")
        scores_df = (
            join_lookup(exploded_df, self.coefficients, "feature")
            .groupBy("_names")
            .agg(probability)
        )
        return join_lookup(with_features_df, scores_df, "_names", "inner").select(
            *rows.columns, "probability"
        )
