"""Incremental logistic regression that trains batch by batch without revisiting earlier batches.

Each batch's log loss is replaced by a quadratic upper bound that is tight at the current coefficients
(Jaakkola and Jordan, 2000). The bounds are additive, so their sum is the only state required. An update is a single
aggregation, needs no learning rate or feature scaling, and cannot diverge.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from slatewise.functions.numeric import sigmoid
from slatewise.operators.frames import (
    broadcast_if_small,
    filter_complete_rows,
    create_literal_df,
)
from slatewise.operators.key_store import KeyStore
from slatewise.sources.batches import BatchedTable
from slatewise.sources.folders import child, materialize

# One in 25 impressions is clicked; these weights roughly balance the two classes.
BALANCED_CLASS_WEIGHTS = (1 / 25, 24 / 25)

_STATE_SCHEMA = StructType(
    [StructField(name, ArrayType(DoubleType())) for name in ("curvature", "pull")]
)


@dataclass(frozen=True)
class IncrementalLogistic:
    """The summed bounds over an intercept and ``inputs``, stored as Hessian ``curvature`` and linear term ``pull``."""

    inputs: tuple[str, ...]
    curvature: np.ndarray
    pull: np.ndarray

    @classmethod
    def untrained(cls, input_cols: Sequence[str]) -> "IncrementalLogistic":
        """Create a model initialised with only the L2 penalty."""
        return cls(
            tuple(input_cols),
            np.identity(len(input_cols) + 1),
            np.zeros(len(input_cols) + 1),
        )

    @property
    def coefficients(self) -> np.ndarray:
        return np.linalg.lstsq(*self._equilibrated(), rcond=None)[0] / np.sqrt(
            np.diag(self.curvature)
        )

    def _equilibrated(self) -> tuple[np.ndarray, np.ndarray]:
        """Scale the linear system to a unit diagonal so that it stays solvable when feature scales differ widely."""
        scale = np.sqrt(np.diag(self.curvature))
        return self.curvature / np.outer(scale, scale), self.pull / scale

    def _margin(self) -> Column:
        intercept, *slopes = self.coefficients.tolist()
        return sum(
            (F.col(name) * slope for name, slope in zip(self.inputs, slopes)),
            F.lit(intercept),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of label 1."""
        return df.withColumn("probability", sigmoid(self._margin()))

    def update(
        self,
        batch_df: DataFrame,
        class_weights: tuple[float, float] = BALANCED_CLASS_WEIGHTS,
    ) -> "IncrementalLogistic":
        """Return a new model updated with a batch of labelled rows."""
        terms = ["1D", *[f"double({name})" for name in self.inputs]]
        upper_indices = np.triu_indices(len(terms))
        weighted_df = batch_df.withColumns(
            {
                "_weight": F.get(F.lit(list(class_weights)), "label"),
                "_half": self._margin() / 2,
            }
        ).withColumn(
            "_bend", F.expr("_weight * nvl(try_divide(tanh(_half), _half), 1) / 4")
        )
        sums = weighted_df.selectExpr(
            *[f"nvl(sum(_weight * (label - 0.5D) * {term}), 0)" for term in terms],
            *[
                f"nvl(sum(_bend * {terms[i]} * {terms[j]}), 0)"
                for i, j in zip(*upper_indices)
            ],
        ).first()
        curvature = np.zeros_like(self.curvature)
        curvature[upper_indices] = curvature.T[upper_indices] = sums[len(terms) :]
        return IncrementalLogistic(
            self.inputs, self.curvature + curvature, self.pull + sums[: len(terms)]
        )


def fit_incremental_logistic(
    batches: Sequence[DataFrame],
    key_cols: Sequence[str],
    input_cols: Sequence[str],
    path: str,
    index_col: str | None = None,
) -> IncrementalLogistic:
    """Update the model stored at ``path`` with each batch in order, checkpointing after every update.

    The keys of each update's rows are stored with the model, and rows with those keys are skipped from then on.
    Reruns are therefore idempotent, an interrupted run resumes where it stopped, and new input is always trained on.
    Each batch reads only the stored keys close to its own in ``index_col``, which defaults to the first key column.
    """
    spark = batches[0].sparkSession
    key_cols = list(key_cols)
    state_table = BatchedTable(spark, child(path, "states"), _STATE_SCHEMA)
    key_store = KeyStore(
        spark,
        child(path, "learnt"),
        batches[0].select(*key_cols).schema,
        index_col or key_cols[0],
    )
    model = IncrementalLogistic.untrained(input_cols)
    committed_ids = state_table.numbers()
    if committed_ids:
        state = state_table.read_batches(committed_ids[-1:]).first()
        curvature = np.reshape(state.curvature, model.curvature.shape)
        model = IncrementalLogistic(model.inputs, curvature, np.array(state.pull))

    for batch_df in batches:
        batch_keys_df = materialize(batch_df.select(*key_cols).distinct())
        new_keys_df = materialize(key_store.unseen(batch_keys_df, committed_ids))
        if not (n_new_keys := new_keys_df.count()):
            continue
        # Skip the semi join in the common case where every key in the batch is new.
        if n_new_keys == batch_keys_df.count():
            model = model.update(filter_complete_rows(batch_df, key_cols))
        else:
            model = model.update(
                batch_df.join(broadcast_if_small(new_keys_df), key_cols, "left_semi")
            )
        state = {
            "curvature": model.curvature.ravel().tolist(),
            "pull": model.pull.tolist(),
        }
        # Keys count as processed only once the state with the same batch number is committed.
        key_store.write(new_keys_df, len(committed_ids))
        state_table.write(
            create_literal_df(
                spark, [state], "curvature: array<double>, pull: array<double>"
            ),
            len(committed_ids),
        )
        committed_ids.append(len(committed_ids))
    return model
