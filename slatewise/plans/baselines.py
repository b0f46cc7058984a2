"""Baseline rankers that need no training, and offline evaluations that compare them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.functions.numeric import coalesce_zero
from slatewise.operators import items, ranking, splits
from slatewise.operators.candidates import (
    attach_item_features,
    explode_candidates,
    get_impression_lists,
)
from slatewise.operators.logs import (
    clicks,
    get_max_timestamp,
    filter_recent_events,
    is_within_days,
)
from slatewise.operators.metrics import compare_rankers
from slatewise.operators.submissions import score_submission, verify_submission
from slatewise.schemas import EVENT_KEY
from slatewise.sources.folders import child, materialize, resolve_output_folder
from slatewise.sources.sinks import write_parquet, write_submission, write_table
from slatewise.sources.tables import read_table, read_tables

BACKTEST_DAYS = (1, 2, 7)


def _write_named_submission(
    ranked_df: DataFrame, output: str | None, name: str
) -> DataFrame:
    return write_submission(
        ranked_df,
        child(
            resolve_output_folder(ranked_df.sparkSession, output),
            f"submission_{name}.csv",
        ),
    )


def popularity_submission(
    spark: SparkSession, data: str, output: str | None = None, days: float = 7
) -> DataFrame:
    """Order the items of each masked clickout by last week's clicks; write ``submission_popular.csv``."""
    train_df, test_df = read_tables(spark, data, "train_log", "test_log")
    return _write_named_submission(
        ranking.recommend_popular(train_df, test_df, days), output, "popular"
    )


def recency_submission(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Rank each masked clickout's items by recency-weighted popularity; write ``submission_recent.csv``."""
    train_df, test_df = read_tables(spark, data, "train_log", "test_log")
    return _write_named_submission(
        ranking.recommend_recent(train_df, test_df), output, "recent"
    )


def blend_submission(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Rank each masked clickout's items by a blend of clicks, property count and low price; write ``submission_blend.csv``."""
    train_df, test_df, metadata_df = read_tables(
        spark, data, "train_log", "test_log", "item_metadata"
    )
    return _write_named_submission(
        ranking.recommend_blend(train_df, test_df, metadata_df), output, "blend"
    )


def typical_price_submission(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Rank each masked clickout's items by closeness to the list's mean price; write ``submission_typical_price.csv``."""
    return _write_named_submission(
        ranking.recommend_typical_price(read_table(spark, data, "test_log")),
        output,
        "typical_price",
    )


def time_weighted_clicks(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Multiply each training click's recency weight by its item's click count; write ``weighted_clicks.csv``."""
    weighted_df = items.compute_time_weighted_clicks(
        read_table(spark, data, "train_log")
    )
    saved_df = write_table(
        weighted_df, child(resolve_output_folder(spark, output), "weighted_clicks.csv")
    )
    return saved_df.select(
        *EVENT_KEY,
        "item_id",
        "n_clicks",
        "linear_weight",
        "weight_of_time",
        "weighted_clicks",
    )


def submission_from_scores(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Rank candidates by saved model scores and merge them into existing submissions; write ``filled_submissions``."""
    scores_df, log_df, templates_df = read_tables(
        spark, data, "model_scores", "train_log", "submissions"
    )
    ranked_df = ranking.rank_candidates(
        ranking.attach_scores(get_impression_lists(log_df), scores_df), F.col("score")
    )
    filled_df = materialize(ranking.fill_submission(templates_df, ranked_df))
    write_table(
        filled_df,
        child(resolve_output_folder(spark, output), "filled_submissions"),
        partition_by=["file_name"],
    )
    return filled_df


def popularity_window_backtest(spark: SparkSession, data: str) -> DataFrame:
    """Backtest 1-day, 2-day, 7-day and all-time popularity against display order on the test log's known clicks."""
    train_df, test_df = read_tables(spark, data, "train_log", "test_log")
    max_timestamp = get_max_timestamp(train_df)
    window_filters = {
        f"last_{days}d": is_within_days(max_timestamp, days) for days in BACKTEST_DAYS
    } | {"all_time": F.lit(True)}
    counts_df = (
        clicks(train_df)
        .groupBy("item_id")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in window_filters.items()
            ]
        )
    )
    candidates_df = attach_item_features(
        explode_candidates(get_impression_lists(clicks(test_df))), counts_df
    )
    return compare_rankers(
        candidates_df,
        {name: coalesce_zero(name) for name in window_filters}
        | {"display_order": F.lit(0)},
    )


def holdout_recommend_verify_score(
    spark: SparkSession, data: str, output: str | None = None, days: float = 7
) -> DataFrame:
    """Run an end-to-end offline evaluation: mask each user's last click, rank by popularity, then verify and score.

    Writes ``masked_log.parquet``, ``ground_truth.csv`` and ``submission_popular.csv``. Each stage reads
    the previous stage's written output, so held-out clicks cannot leak into the ranker.
    """
    log_df = read_table(spark, data, "train_log")
    output_dir = resolve_output_folder(spark, output)
    ground_truth_df = write_table(
        splits.get_holdout_ground_truth(log_df), child(output_dir, "ground_truth.csv")
    )
    masked_df = write_parquet(
        splits.mask_holdout(log_df, ground_truth_df).drop("true_item_id"),
        child(output_dir, "masked_log.parquet"),
    )

    targets_df = get_impression_lists(
        masked_df.filter(F.col("reference").isNull()).join(
            ground_truth_df, list(EVENT_KEY), "left_semi"
        )
    )
    popularity_df = items.count_item_clicks(filter_recent_events(masked_df, days))
    submission_df = _write_named_submission(
        ranking.rank_by_item_score(targets_df, popularity_df, "n_clicks"),
        output_dir,
        "popular",
    )

    named_submission_df = submission_df.withColumn("file_name", F.lit("popular"))
    checks_df = verify_submission(named_submission_df, ground_truth_df, ["popular"])
    return checks_df.select(
        ground_truth_df.agg(F.count("*")).scalar().alias("n_targets"),
        F.col("n_rows").alias("n_submitted"),
        "repeated_sessions",
        "missing_sessions",
        score_submission(named_submission_df, ground_truth_df)
        .agg(F.max("mrr"))
        .scalar()
        .alias("mrr"),
    )
