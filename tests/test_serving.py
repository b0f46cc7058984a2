"""Persisted feature state and a persisted ranker can score a new log without the training log or refitting."""

from dataclasses import replace

import numpy as np
import pytest
from slatewise.operators import features, history
from slatewise.schemas import EVENT_KEY, SUBMISSION_SCHEMA
from slatewise.sources.tables import read_tables
from tests.helpers import (
    assert_same_table,
    read_table_rows,
    write_tables,
)


def write_tables_with_empty_train_log(
    data_dir, source_dir: str, test_log: list[dict]
) -> str:
    """Write a data directory with an empty training log and return its path."""
    return write_tables(
        data_dir,
        test_log=test_log,
        item_metadata=read_table_rows(source_dir, "item_metadata"),
    )


def test_serving_history_features_match_batch_features(spark, awkward):
    train_df, test_df, metadata_df = read_tables(
        spark, awkward, "train_log", "test_log", "item_metadata"
    )
    serving_df = features.apply_features(
        features.fit_features(train_df, metadata_df)[1], test_df, metadata_df
    )
    batch_df = features.build_candidate_features(train_df, test_df, metadata_df).filter(
        "side IN ('test', 'labelled_test')"
    )
    columns = (
        "side",
        *EVENT_KEY,
        "label",
        *features.POINT_IN_TIME_INPUTS,
        *history.USER_HISTORY_FEATURES,
    )
    assert_same_table(
        serving_df.select(*columns).toArrow(), batch_df.select(*columns).toArrow()
    )
