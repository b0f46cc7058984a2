"""Tests for the rolling checkpoint that supports boosting with early stopping."""

import numpy as np
import pytest
from slatewise.operators.metrics import log_loss
from slatewise.sources.folders import RollingCheckpoint, exists
from tests.helpers import collect_column

FEATURE_COLUMNS = ["noise", "signal"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic data whose label correlates with ``signal``, with a third held out for validation."""
    return spark.range(3_000, numPartitions=2).selectExpr(
        "id % 3 = 0 AS held_out",
        "pmod(hash(id), 100) AS signal",
        "IF(id % 10 = 0, NULL, pmod(hash(id, 1), 100)) AS noise",
        "int(pmod(hash(id), 100) + pmod(hash(id, 2), 40) > 100) AS label",
    )


def test_rolling_checkpoint_keeps_only_latest_version(spark):
    checkpoint = RollingCheckpoint()
    first_df = checkpoint.store(spark.range(3))
    old_files = first_df.inputFiles()
    second_df = checkpoint.store(first_df.selectExpr("id + 1 AS id"))
    assert collect_column(second_df, "id") == [1, 2, 3] and not any(
        exists(spark, file) for file in old_files
    )
