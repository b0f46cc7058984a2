"""Tests that run jobs on small inputs and compare against hand-computed results."""

import math

import pytest

from slatewise.plans import baselines, evaluation, items, sessions
from tests.helpers import make_clickout, collect_column, make_event, write_tables


def collect_recommendations(submission_df) -> list[str]:
    return collect_column(submission_df, "item_recommendations", "step")


def test_tied_events_get_max_rank(spark, tmp_path):
    log = [
        make_clickout(1, 7, [7], timestamp=5),
        make_event(3, timestamp=5),
        make_clickout(2, None, [7], timestamp=9),
    ]
    ranks_df = sessions.session_ranks(spark, write_tables(tmp_path, train_log=log * 2))
    ordered_df = ranks_df.select(
        "step", "step_rank", "sess_step", "clickout_rank"
    ).orderBy("timestamp", "step")
    assert ordered_df.collect() == [(1, 1, 2, 2), (3, 3, 2, None), (2, 2, 3, 1)]


def test_non_item_event_ends_consecutive_run(spark, tmp_path):
    log = [
        make_event(1, reference=7),
        make_clickout(2, 7, [7]),
        make_event(3, "search for poi", 7),
        make_event(4, reference=7),
    ]
    runs_df = sessions.longest_runs(spark, write_tables(tmp_path, train_log=log * 2))
    assert sorted(runs_df.collect()) == [("s", -1, 1), ("s", 7, 2)]


def test_prices_closest_to_mean_rank_first(spark, tmp_path):
    targets = [
        make_clickout(1, None, [1, 2, 3, 4], [0, 60, 40, 100]),
        make_clickout(2, None, [5, 6, 5], [10, 90, 41]),
    ]
    submission_df = baselines.typical_price_submission(
        spark, write_tables(tmp_path, test_log=targets)
    )
    assert collect_recommendations(submission_df) == ["2 3 1 4", "5 5 6"]


def test_recent_clicks_have_higher_weight(spark, tmp_path):
    # Weights in tenths: item 1 has 2 + 2 + 2, item 2 has 6, and item 3 has 11.
    clicks = [(1, 0), (1, 5), (1, 19), (2, 50), (3, 100)]
    log = [
        make_clickout(step, item, [item], timestamp=ts)
        for step, (item, ts) in enumerate(clicks)
    ]
    data_dir = write_tables(
        tmp_path,
        train_log=log,
        test_log=[make_clickout(1, None, [4, 2, 1, 3]), make_clickout(2, None, [1, 2])],
    )
    assert collect_recommendations(baselines.recency_submission(spark, data_dir)) == [
        "3 2 1 4",
        "1 2",
    ]


def test_blend_sums_z_scores(spark, tmp_path):
    # Z-scores for items 1 to 3: -1, 0, 1 for clicks; 1, -1, 0 for properties; 0, -1.22, 1.22 for price.
    log = [
        make_clickout(step, item, [item])
        for step, item in enumerate([1, 2, 2, 3, 3, 3])
    ]
    metadata = [
        {"item_id": item, "properties": tags}
        for item, tags in [(1, "a|b|c"), (2, "a|a"), (3, "a|b")]
    ]
    target = make_clickout(1, None, [4, 3, 1, 2], [50, 60, 50, 40])
    data_dir = write_tables(
        tmp_path, train_log=log, test_log=[target], item_metadata=metadata
    )
    assert collect_recommendations(baselines.blend_submission(spark, data_dir)) == [
        "2 1 3 4"
    ]


def test_properties_are_ranked_by_click_rate_and_click_count(spark, tmp_path):
    log = [
        make_clickout(1, 1, [1, 2]),
        make_clickout(2, 2, [2, 3]),
        make_clickout(3, 2, [2, 3]),
    ]
    metadata = [
        {"item_id": item, "properties": tags}
        for item, tags in enumerate(["Spa|Bar", "Bar", "Gym", "Zoo"], 1)
    ]
    top_df = items.top_properties(
        spark,
        write_tables(tmp_path, train_log=log, item_metadata=metadata),
        min_clicks=1,
    )
    spa = ("Spa", 1, 1.0)
    bar = ("Bar", 3, 0.75)
    gym = ("Gym", 0, 0.0)
    rankings = {
        "clicks": [bar, spa, gym, ("Zoo", 0, None)],
        "ratio": [spa, bar, gym],
        "supported_ratio": [bar],
    }
    expected = [
        (metric, rank, *row)
        for metric, rows in rankings.items()
        for rank, row in enumerate(rows, 1)
    ]
    assert sorted(top_df.collect()) == expected


@pytest.fixture(scope="module")
def scored(tmp_path_factory) -> str:
    """Return a data directory where clicked items score 0.9 and 0.5, and unclicked items 0.7, 0.5 and 0.2."""
    scores = [(1, 1, 0.9), (1, 1, 0.3), (1, 2, 0.7), (1, 3, math.nan)]
    scores += [(2, 1, 0.5), (2, 2, 0.5), (2, 3, 0.2), (9, 1, 1.0)]
    return write_tables(
        tmp_path_factory.mktemp("scored"),
        train_log=[make_clickout(1, 1, [1, 2, 3]), make_clickout(2, 2, [1, 2, 3])],
        model_scores=[
            make_event(step, item_id=item, score=score) for step, item, score in scores
        ],
    )


def test_roc_curve_has_one_point_per_distinct_score(spark, scored):
    points = [
        (1, 0.9, 1, 0, 0.5, 0),
        (2, 0.7, 1, 1, 0.5, 1 / 3),
        (3, 0.5, 2, 2, 1, 2 / 3),
        (4, 0.2, 2, 3, 1, 1),
    ]
    assert sorted(evaluation.roc_curve(spark, scored).collect()) == points


def test_score_quality_summary(spark, scored):
    log_loss = -math.log(0.9 * 0.3 * 0.5 * 0.5 * 0.8) / 5
    summary = evaluation.score_quality_summary(spark, scored).first()
    assert tuple(summary) == pytest.approx((5, 2, 3 / 5, 7 / 12, log_loss, 4.5 / 6))


def test_classification_report(spark, scored):
    report = {
        row.scope: tuple(row[1:])
        for row in evaluation.classification_report(spark, scored).collect()
    }
    expected = {
        "0": (2 / 3, 3),
        "1": (1 / 2, 2),
        "macro": (7 / 12, 5),
        "weighted": (3 / 5, 5),
    }
    assert report == {
        scope: pytest.approx((value,) * 3 + (support,))
        for scope, (value, support) in expected.items()
    }
