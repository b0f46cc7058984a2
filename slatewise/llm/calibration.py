"""Calibrate raw model scores into probabilities with Platt scaling (Platt, 1999)."""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scores are binned so that every held-out row is used while the data collected to the driver stays bounded.
_BINS_PER_UNIT = 128
_MAX_ABS_SCORE = 32
_L2_PENALTY = 1e-3


class Calibration(NamedTuple):
    """Platt scaling parameters. The log odds of the positive class are ``slope * score + intercept``."""

    slope: float = 0.0
    intercept: float = 0.0

    def log_odds(self, score):
        return score * self.slope + self.intercept


def _fit_platt_scaling(bins: Sequence[tuple[float, int, int]]) -> Calibration:
    """Fit Platt scaling to (score, positives, negatives) bins with Newton's method.

    Label smoothing keeps the parameters finite when the classes are separable.
    """
    n_positive = sum(row[1] for row in bins)
    n_negative = sum(row[2] for row in bins)
    pos_target = (n_positive + 1) / (n_positive + 2)
    neg_target = 1 / (n_negative + 2)
    points = [
        (score, n_pos + n_neg, n_pos * pos_target + n_neg * neg_target)
        for score, n_pos, n_neg in bins
    ]

    calibration = Calibration()
    for _ in range(100):
        grad_slope = _L2_PENALTY * calibration.slope
        grad_intercept = 0.0
        hess_slope = _L2_PENALTY
        hess_cross = 0.0
        hess_intercept = _L2_PENALTY
        for score, n, target in points:
            prob = 0.5 + 0.5 * math.tanh(calibration.log_odds(score) / 2)
            error = n * prob - target
            weight = n * prob * (1 - prob)
            grad_slope = grad_slope + error * score
            grad_intercept = grad_intercept + error
            hess_slope = hess_slope + weight * score * score
            hess_cross = hess_cross + weight * score
            hess_intercept = hess_intercept + weight
        determinant = hess_slope * hess_intercept - hess_cross * hess_cross
        step = (
            hess_intercept * grad_slope - hess_cross * grad_intercept
        ) / determinant, (
            hess_slope * grad_intercept - hess_cross * grad_slope
        ) / determinant
        calibration = Calibration(
            calibration.slope - step[0], calibration.intercept - step[1]
        )
        if math.hypot(*step) < 1e-9:
            break
    return calibration


def fit_calibrations(
    holdout_df: DataFrame, score: Column, is_positive: Column, group_key: Column
) -> dict[object, Calibration]:
    """Fit one calibration per value of the low-cardinality ``group_key``, using all rows."""
    clipped_score = F.greatest(
        F.least(score, F.lit(_MAX_ABS_SCORE)), F.lit(-_MAX_ABS_SCORE)
    )
    grouped = holdout_df.groupBy(
        group_key.alias("group"),
        (F.round(clipped_score * _BINS_PER_UNIT) / _BINS_PER_UNIT).alias("bin"),
    )
    bins_by_group = defaultdict(list)
    for group, *row in grouped.agg(
        F.count_if(is_positive), F.count_if(~is_positive)
    ).collect():
        bins_by_group[group].append(tuple(row))
    return {
        group: _fit_platt_scaling(sorted(rows)) for group, rows in bins_by_group.items()
    }
