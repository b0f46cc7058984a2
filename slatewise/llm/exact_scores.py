"""Helpers for exact inner products of integer vectors of any magnitude.

Components are stored as doubles, which represent any floored float exactly. Tasks use native arithmetic for typical
vectors and fall back to Python's arbitrary-precision integers for the rare ones with a large norm.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_INT64_INFO = np.iinfo(np.int64)
# Every double of at least this magnitude is an integer.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def scale_and_floor(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component as a double, or null where the result is not finite."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        floored = F.when(
            F.abs(scaled) < _DOUBLE_INTEGER_THRESHOLD, F.floor(scaled).cast("double")
        )
        return floored.when(F.abs(scaled) < float("inf"), scaled)

    return F.transform(vector, quantize)


def to_python_ints(values: np.ndarray) -> np.ndarray:
    """Convert integer-valued numbers to an object array of Python ints."""
    return np.frompyfunc(int, 1, 1)(values)


def clip_to_int64(scores: np.ndarray) -> np.ndarray:
    """Cast scores to int64, clipping out-of-range values so that they still sort above or below the rest."""
    return (
        scores.clip(_INT64_INFO.min, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    ).astype(np.int64)


def fail_on_overflow(score_col: str) -> Column:
    """Return the score column, failing the job if a value is at an int64 bound and may have been clipped."""
    overflow_error = F.raise_error(
        F.lit("A returned score does not fit a 64-bit integer; lower the scale")
    )
    return (
        F.when(
            F.col(score_col).between(_INT64_INFO.min + 1, _INT64_INFO.max - 1),
            F.col(score_col),
        )
        .otherwise(overflow_error)
        .alias(score_col)
    )
