"""Test that calibration recovers the slope and intercept used to generate the labels."""

import math

import pytest
from pyspark.sql import functions as F

from slatewise.functions.numeric import deterministic_uniform, sigmoid
from slatewise.llm.calibration import fit_calibrations


def test_fits_per_group_and_keeps_slope_finite_for_separable_classes(spark):
    score = 6 * deterministic_uniform(0, "id") - 3
    is_noisy = F.col("id") % 2 == 0
    is_positive = F.when(
        is_noisy, deterministic_uniform(1, "id") < sigmoid(2 * score - 1)
    ).otherwise(score > 0)
    calibrations = fit_calibrations(spark.range(100_000), score, is_positive, is_noisy)
    assert (
        calibrations[True] == pytest.approx((2, -1), abs=0.06)
        and 10 < calibrations[False].slope < math.inf
    )
