"""Invariants of random splits, folds and resampling that hold regardless of the rows sampled."""

import math

import numpy as np
import pandas as pd
import pytest

from slatewise.plans import splits
from slatewise.schemas import CANDIDATE_KEY, GROUND_TRUTH_SCHEMA, EVENT_KEY
from tests.helpers import (
    assert_same_table,
    make_clickout,
    run_sql_with_ctes,
    write_tables,
)

LABELLED_SQL = "SELECT * FROM train_offered WHERE number IS NOT NULL"


def to_sorted_tuples(pdf: pd.DataFrame, columns) -> list[tuple]:
    return sorted(pdf[list(columns)].itertuples(index=False, name=None))


@pytest.mark.parametrize(
    "job",
    [
        splits.last_clickout_split,
        splits.stratified_folds,
        splits.undersample_candidates,
        splits.adaptive_oversample,
    ],
)
def test_result_is_invariant_to_row_order_and_duplicates(
    spark, request, prefetched, awkward, reshuffled, job
):
    results = prefetched.result(
        request,
        lambda job_fn: [
            job_fn(spark, data_dir).toArrow() for data_dir in (awkward, reshuffled)
        ],
    )
    assert_same_table(*results)


def test_last_clickout_split_preserves_rows_and_splits_by_session(spark, medium):
    result = splits.last_clickout_split(spark, medium).toPandas()
    expected = run_sql_with_ctes(
        medium,
        """SELECT * FROM train_events WHERE is_clickout
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, session_id DESC, step DESC) = 1""",
    )
    assert to_sorted_tuples(result, GROUND_TRUTH_SCHEMA.names) == to_sorted_tuples(
        expected, GROUND_TRUTH_SCHEMA.names
    )
    sessions = result.drop_duplicates(["session_id", "side"])
    assert sessions.session_id.is_unique
    assert (sessions.side == "test").mean() == pytest.approx(
        0.2, abs=2 / math.sqrt(len(sessions))
    )


@pytest.mark.parametrize("cap", [0, 1, 13])
def test_validation_split_takes_first_sessions_in_key_order(
    spark, awkward, tiny_slices, cap
):
    result = splits.validation_split(spark, awkward, cap).toPandas()
    assert (
        to_sorted_tuples(result[result.side == "validation"], EVENT_KEY)
        == to_sorted_tuples(result[result.is_last], EVENT_KEY)[:cap]
    )


def test_folds_are_balanced(spark, awkward, tiny_slices):
    result = splits.stratified_folds(spark, awkward).toPandas()
    expected = run_sql_with_ctes(
        awkward,
        """SELECT *, list_position(item_list, number) AS clicked_position FROM lists
        WHERE source = 'train' AND clicked_position IS NOT NULL""",
    )
    assert to_sorted_tuples(
        result, [*EVENT_KEY, "clicked_position"]
    ) == to_sorted_tuples(expected, [*EVENT_KEY, "clicked_position"])
    assert np.ptp(np.bincount(result.shuffled_fold, minlength=10)) <= 1
    for _, stratum in result.groupby("clicked_position"):
        assert np.ptp(np.bincount(stratum.stratified_fold, minlength=5)) <= 1
    assert result.sort_values(list(EVENT_KEY)).shuffled_fold.diff().nunique() > 10


def test_undersampling_keeps_minority_class_and_samples_majority_uniformly(
    spark, medium
):
    result = splits.undersample_candidates(spark, medium).toPandas()
    candidates = run_sql_with_ctes(medium, LABELLED_SQL)
    assert to_sorted_tuples(
        result[result.label == 1], result.columns
    ) == to_sorted_tuples(candidates[candidates.label == 1], result.columns)
    sampled = result[result.label == 0]
    negatives = candidates[candidates.label == 0]
    matched_rows = set(to_sorted_tuples(sampled, result.columns)) & set(
        to_sorted_tuples(negatives, result.columns)
    )
    assert len(matched_rows) == len(sampled) == len(result) / 2
    for column in ("timestamp", "impression_index"):
        assert abs(sampled[column].mean() - negatives[column].mean()) < 4 * negatives[
            column
        ].std() / math.sqrt(len(sampled))


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_oversampling_interpolates_between_nearest_neighbours(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = splits.adaptive_oversample(spark, data_dir).toPandas()
    candidates = run_sql_with_ctes(data_dir, LABELLED_SQL)
    features = ["price", "mean_price"]
    scale = candidates[features].std(ddof=0).to_numpy()
    positives = candidates.loc[candidates.label == 1, [*CANDIDATE_KEY, *features]]
    points = positives[features].to_numpy() / scale
    positives["fifth"] = np.sort(np.linalg.norm(points[:, None] - points, axis=2))[:, 5]

    merged = result.merge(positives, on=list(CANDIDATE_KEY), suffixes=("", "_parent"))
    parent = merged[["price_parent", "mean_price_parent"]].to_numpy()
    neighbour = merged[["partner_price", "partner_mean_price"]].to_numpy()
    assert (
        len(merged)
        == len(result)
        == pytest.approx(len(candidates) - 2 * len(positives), rel=0.1)
    )
    assert not result.duplicated([*CANDIDATE_KEY, "copy_no"]).any()
    assert merged.gap.between(0, 1).all() and merged.gap.mean() == pytest.approx(
        0.5, abs=0.05
    )
    assert np.allclose(
        merged[features], parent + merged[["gap"]].to_numpy() * (neighbour - parent)
    )
    assert (
        np.linalg.norm((neighbour - parent) / scale, axis=1) <= merged.fifth + 1e-9
    ).mean() > 0.9


def test_oversampling_skips_positives_without_negative_neighbours(spark, tmp_path):
    without_negatives = [
        make_clickout(step, 1, [1], [900 + step]) for step in range(10)
    ]
    with_negatives = [
        make_clickout(step, 1, list(range(1, 21)), [step * 5] * 20)
        for step in range(10, 20)
    ]
    result = splits.adaptive_oversample(
        spark, write_tables(tmp_path, train_log=without_negatives + with_negatives)
    ).toPandas()
    assert result.groupby("step").size().to_dict() == {
        step: 17 for step in range(10, 20)
    }
