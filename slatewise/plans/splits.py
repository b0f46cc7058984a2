"""Holdouts, validation sets, cross-validation folds and class-balanced samples of the training log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.operators import splits
from slatewise.operators.candidates import (
    clicked_position,
    get_impression_lists,
    build_training_candidates,
)
from slatewise.operators.logs import filter_clickouts, clicks, deduplicate_events
from slatewise.operators.oversampling import adasyn
from slatewise.operators.scaling import standardize
from slatewise.schemas import CANDIDATE_KEY, GROUND_TRUTH_SCHEMA, EVENT_KEY
from slatewise.sources.folders import child, materialize, resolve_output_folder
from slatewise.sources.sinks import write_table
from slatewise.sources.tables import read_table


def mask_holdout(
    spark: SparkSession, data: str, output: str | None = None, by: str = "user_id"
) -> DataFrame:
    """Make a test set by hiding each user's last click; write ``masked_log.csv`` and ``ground_truth.csv``."""
    log_df = read_table(spark, data, "train_log")
    output_dir = resolve_output_folder(spark, output)
    ground_truth_df = write_table(
        splits.get_holdout_ground_truth(log_df, by),
        child(output_dir, "ground_truth.csv"),
    )
    masked_df = splits.mask_holdout(deduplicate_events(log_df), ground_truth_df)
    write_table(masked_df.drop("true_item_id"), child(output_dir, "masked_log.csv"))
    return masked_df


def last_clickout_split(
    spark: SparkSession, data: str, test_fraction: float = 0.2, seed: int = 0
) -> DataFrame:
    """Return each user's last clickout, randomly assigned to ``train`` or ``test`` by session."""
    latest_df = splits.get_latest_clickouts(
        filter_clickouts(
            read_table(spark, data, "train_log"), GROUND_TRUTH_SCHEMA.names
        ),
        "user_id",
    )
    split_df = splits.random_split(latest_df, ["session_id"], test_fraction, seed)
    return split_df.select(
        *latest_df.columns,
        F.when(F.col("held_out"), "test").otherwise("train").alias("side"),
    )


def validation_split(
    spark: SparkSession, data: str, cap: int = splits.MAX_VALIDATION_LISTS
) -> DataFrame:
    """Hold out each session's last known click for validation, up to ``cap``; use the other clicks for training."""
    return splits.validation_split(
        clicks(read_table(spark, data, "train_log")).select(*EVENT_KEY).distinct(), cap
    )


def stratified_folds(spark: SparkSession, data: str, seed: int = 0) -> DataFrame:
    """Assign clickouts to five folds stratified by clicked position, and to ten shuffled folds."""
    clickouts_df = clicked_position(
        get_impression_lists(read_table(spark, data, "train_log"))
    ).select(*EVENT_KEY, "clicked_position")
    return splits.assign_cross_validation_folds(
        clickouts_df, EVENT_KEY, "clicked_position", seed
    )


def undersample_candidates(spark: SparkSession, data: str, seed: int = 0) -> DataFrame:
    """Balance the click training set by undersampling the majority class to the size of the minority class."""
    candidates_df = build_training_candidates(read_table(spark, data, "train_log"))
    return splits.undersample(
        candidates_df.select(*CANDIDATE_KEY, "item_id", "price", "label"),
        CANDIDATE_KEY,
        "label",
        seed,
    )


def adaptive_oversample(spark: SparkSession, data: str, seed: int = 0) -> DataFrame:
    """Oversample clicked examples with ADASYN on price and mean price until the classes are roughly balanced."""
    feature_cols = ["price", "mean_price"]
    candidates_df = build_training_candidates(read_table(spark, data, "train_log"))
    features_df = materialize(
        candidates_df.select(*CANDIDATE_KEY, *feature_cols, "label")
    )
    scaled_df = standardize(features_df, features_df, feature_cols, prefix="z_")
    return adasyn(
        scaled_df,
        CANDIDATE_KEY,
        feature_cols,
        coordinates=[f"z_{name}" for name in feature_cols],
        seed=seed,
    )
