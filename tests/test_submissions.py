"""Tests for ranking, verifying and scoring submissions, using inputs small enough to check by hand."""

import pytest
from pyspark.sql import functions as F

from slatewise.operators import ranking
from slatewise.operators.candidates import explode_candidates, get_impression_lists
from slatewise.operators.metrics import mrr_from_scores
from slatewise.plans import baselines, evaluation, splits
from slatewise.schemas import GROUND_TRUTH_SCHEMA, SESSION_LOG_SCHEMA, SUBMISSION_SCHEMA
from tests.helpers import (
    make_clickout,
    collect_column,
    read_csv_rows,
    make_event,
    make_dataframe,
    write_tables,
)

WEEK_SECONDS = 7 * 86_400
HEADER = ",".join(SUBMISSION_SCHEMA.names)


def test_popularity_counts_last_week_and_breaks_ties_by_display_order(spark):
    recent_clicks = [
        make_clickout(step, item, [item], timestamp=WEEK_SECONDS + 1)
        for step, item in enumerate([2, 2, 3, 3])
    ]
    cutoff_clicks = [
        make_clickout(step, 1, [1], timestamp=WEEK_SECONDS) for step in range(5)
    ]
    train_df = make_dataframe(
        spark,
        [*recent_clicks, *cutoff_clicks, make_event(9, timestamp=2 * WEEK_SECONDS)],
    )
    test_df = make_dataframe(
        spark, [make_clickout(1, None, [1, 2, 3, 1]), make_clickout(2, 1, [1])]
    )
    assert collect_column(
        ranking.recommend_popular(train_df, test_df), "item_recommendations"
    ) == ["2 3 1 1"]


def test_ranking_sorts_null_scores_last_and_truncates_to_top_k(spark):
    candidates_df = explode_candidates(
        get_impression_lists(
            make_dataframe(spark, [make_clickout(1, None, [1, 2, 3, 4])])
        )
    )
    score = F.when(F.col("item_id") > 1, F.col("item_id") - 10)
    assert (
        ranking.rank_candidates(candidates_df, score).first().item_recommendations
        == "4 3 2 1"
    )
    assert (
        ranking.rank_candidates(candidates_df, score, k=2).first().item_recommendations
        == "4 3"
    )


def test_recency_weights(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        train_log=[
            make_clickout(1, 5, [5], timestamp=ts) for ts in (0, 15, 20, 99, 100)
        ],
    )
    assert collect_column(
        baselines.time_weighted_clicks(spark, data_dir), "weight_of_time"
    ) == [0.2, 0.2, 0.3, 1.0, 1.1]


@pytest.mark.parametrize(
    "clicks, mrr", [([3, 2, 1], 11 / 18), ([9, 2, 1], 0.5), ([4, 1, 1], 0.75)]
)
def test_mean_reciprocal_rank(spark, clicks, mrr):
    log_df = make_dataframe(
        spark,
        [make_clickout(step, item, [4, 3, 2, 1]) for step, item in enumerate(clicks)],
    )
    scored_df = explode_candidates(get_impression_lists(log_df)).withColumn(
        "score", 1 / F.col("item_id")
    )
    assert mrr_from_scores(scored_df).first().mrr == pytest.approx(mrr)


def test_scores_csv_submission_with_default_and_custom_metrics(spark, tmp_path):
    (tmp_path / "mine.csv").write_text(
        f"{HEADER}\nu,01,5,1,101 103 104 102 105 100\nu,1,5,1,103 105 101\nu,x,5,1,7\n"
    )
    (tmp_path / "truth.csv").write_text(
        ",".join(GROUND_TRUTH_SCHEMA.names)
        + "\nu,01,5,1,102,,\nu,1,5,1,105,,\nu,y,5,1,7,,\n"
    )
    file_kwargs = {"submission_file": "mine.csv", "ground_truth_file": "truth.csv"}
    assert evaluation.score_submissions(spark, tmp_path, **file_kwargs).collect() == [
        ("mine.csv", 3, 2, 0.375)
    ]

    def hit_at_3(item, ranked_items):
        return F.array_contains(F.slice(ranked_items, 1, 3), item).cast("double")

    assert (
        evaluation.score_submissions(spark, tmp_path, **file_kwargs, metric=hit_at_3)
        .first()
        .mrr
        == 0.5
    )


@pytest.mark.parametrize(
    "text, failed",
    [
        (f"{HEADER}\nu,a,1,1,5\nu,b,1,1,5\n", None),
        (
            "step,session_id,user_id,item_recommendations,timestamp\n1,a,u,5,1\n1,b,u,5,1\n",
            None,
        ),
        (f"{HEADER},file_name\nu,a,1,1,5,x\nu,b,1,1,5,x\n", "columns_ok"),
        ("user_id,session_id\nu,a\nu,b\n", "columns_ok"),
        (f"{HEADER}\nu,a,1,1,5\nu,b,1,1,5\nu,b,2,2,5\n", "duplicates_ok"),
        (f"{HEADER}\nu,a,1,1,5\nu,b,1,1,5\nu,,1,1,5\n", "sessions_ok"),
        (f"{HEADER}\n", "sessions_ok"),
    ],
)
def test_verify_submissions_reports_failed_checks(spark, tmp_path, text, failed):
    masked_lines = "".join(
        f'u,{session},1,1,clickout item,,NA,"A, B",mobile,,5,9\n' for session in "ab"
    )
    (tmp_path / "log.csv").write_text(
        ",".join(SESSION_LOG_SCHEMA.names) + "\n" + masked_lines
    )
    (tmp_path / "mine.csv").write_text(text)
    (checks,) = evaluation.verify_submissions(
        spark, tmp_path, "mine.csv", "log.csv"
    ).collect()
    failures = {name for name, value in checks.asDict().items() if value is False}
    assert failures == ({failed, "passed"} if failed else set())


def test_rerun_overwrites_submission(spark, small, awkward, tmp_path):
    baselines.popularity_submission(spark, small, tmp_path)
    returned_rows = baselines.popularity_submission(spark, awkward, tmp_path).collect()
    written_rows = read_csv_rows(tmp_path / "submission_popular.csv")
    assert list(written_rows[0]) == SUBMISSION_SCHEMA.names
    assert sorted(tuple(row.values()) for row in written_rows) == sorted(
        tuple(map(str, row)) for row in returned_rows
    )


def test_masked_log_does_not_leak_held_out_click(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        train_log=[
            make_clickout(1, 5, [5, 6]),
            make_clickout(2, 6, [5, 6]),
            make_clickout(2, 6, [5, 6]),
        ],
    )
    splits.mask_holdout(spark, data_dir, tmp_path / "out")
    masked_log, ground_truth = (
        read_csv_rows(tmp_path / "out" / name)
        for name in ("masked_log.csv", "ground_truth.csv")
    )
    assert list(masked_log[0]) == SESSION_LOG_SCHEMA.names
    assert sorted((row["step"], row["reference"]) for row in masked_log) == [
        ("1", "5"),
        ("2", ""),
    ]
    assert [list(row.values()) for row in ground_truth] == [
        ["u", "s", "1002", "2", "6", "5|6", "50|50"]
    ]
