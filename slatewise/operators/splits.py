"""Holdout splits, cross-validation folds and class balancing. Sampling hashes a seed and the row key, so it is reproducible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatewise.functions.numeric import deterministic_uniform, coalesce_zero
from slatewise.operators.frames import join_lookup, union_by_name
from slatewise.operators.groups import add_group_row_index
from slatewise.operators.logs import clicks
from slatewise.operators.ordering import add_row_index, select_row_range
from slatewise.schemas import GROUND_TRUTH_SCHEMA, EVENT_KEY, LOG_ORDER
from slatewise.sources.folders import materialize

MAX_VALIDATION_LISTS = 50_000
FOLD_COUNTS = {"stratified": 5, "shuffled": 10}
_SAMPLING_BUCKETS = 4_096


def get_latest_clickouts(clickouts_df: DataFrame, group_col: str) -> DataFrame:
    """Return the latest clickout per ``group_col`` (``user_id`` or ``session_id``), with all its columns."""
    latest_row = F.max_by(F.struct(*clickouts_df.columns), F.struct(*LOG_ORDER))
    return (
        clickouts_df.groupBy(group_col)
        .agg(latest_row.alias("latest"))
        .select("latest.*")
    )


def get_holdout_ground_truth(
    log_df: DataFrame, group_col: str = "user_id"
) -> DataFrame:
    """Return the last known click of each user or session as the holdout ground truth."""
    return get_latest_clickouts(
        clicks(log_df).select(*GROUND_TRUTH_SCHEMA.names), group_col
    )


def mask_holdout(log_df: DataFrame, ground_truth_df: DataFrame) -> DataFrame:
    """Null out ``reference`` for ground truth clicks, including duplicate rows, and keep the item in ``true_item_id``."""
    holdout_df = ground_truth_df.select(
        *EVENT_KEY, F.col("reference").cast("bigint").alias("true_item_id")
    )
    masked_reference = F.when(F.col("true_item_id").isNull(), F.col("reference"))
    return (
        log_df.join(holdout_df, list(EVENT_KEY), "left")
        .withColumn("reference", masked_reference)
        .select(*log_df.columns, "true_item_id")
    )


def random_split(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float = 0.2,
    seed: int = 0,
    output_col: str = "held_out",
) -> DataFrame:
    """Flag about ``test_fraction`` of the rows as held out. Rows with the same ``keys`` fall in the same split."""
    return df.withColumn(output_col, deterministic_uniform(seed, *keys) < test_fraction)


def validation_split(
    clickouts_df: DataFrame, max_validation_lists: int = MAX_VALIDATION_LISTS
) -> DataFrame:
    """Split deduplicated clickouts into train and validation sets, adding ``is_last`` and ``side``.

    The validation set is the last clickout of each session, limited to the first ``max_validation_lists`` in key
    order. All other rows go to the training set.
    """
    latest_df = materialize(
        get_latest_clickouts(clickouts_df.select(*EVENT_KEY), "session_id")
    )
    cutoff_key = (
        select_row_range(latest_df, EVENT_KEY, 0, max_validation_lists)
        .agg(F.max(F.struct(*EVENT_KEY)))
        .scalar()
    )
    flags_df = latest_df.select(
        *EVENT_KEY,
        (F.struct(*EVENT_KEY) <= cutoff_key).eqNullSafe(True).alias("_validates"),
    )
    return clickouts_df.join(flags_df, list(EVENT_KEY), "left").select(
        *clickouts_df.columns,
        F.col("_validates").isNotNull().alias("is_last"),
        F.when(F.col("_validates"), "validation").otherwise("train").alias("side"),
    )


def assign_folds(
    df: DataFrame,
    keys: Sequence[str],
    num_folds: int,
    output_col: str,
    stratify_cols: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Assign rows with unique ``keys`` to ``num_folds`` folds round-robin, in random order within each stratum.

    Fold sizes differ by at most one, both overall and within each stratum.
    """
    randomized_df = materialize(
        df.withColumn("_draw", deterministic_uniform(seed, F.lit(output_col), *keys))
    )
    indexed_df, _ = add_row_index(
        randomized_df, [*stratify_cols, "_draw", *keys], output_col
    )
    return indexed_df.withColumn(
        output_col, (F.col(output_col) % num_folds).cast("int")
    ).drop("_draw")


def assign_cross_validation_folds(
    df: DataFrame, keys: Sequence[str], label_col: str, seed: int = 0
) -> DataFrame:
    """Add ``stratified_fold`` (5 folds, stratified by ``label_col``) and ``shuffled_fold`` (10 random folds)."""
    stratified_df = assign_folds(
        df, keys, FOLD_COUNTS["stratified"], "stratified_fold", [label_col], seed
    )
    return assign_folds(
        stratified_df, keys, FOLD_COUNTS["shuffled"], "shuffled_fold", seed=seed
    )


def undersample(
    df: DataFrame, keys: Sequence[str], label_col: str, seed: int = 0
) -> DataFrame:
    """Undersample every class to exactly the minority class size, keeping the rows with the lowest random values.

    A histogram of the random values identifies the buckets that are kept in full. These only need a filter, so
    ranking is limited to the boundary bucket in which each class reaches its quota.
    """
    bucketed_df = df.withColumn("_draw", deterministic_uniform(seed, *keys)).withColumn(
        "_bucket", F.floor(F.col("_draw") * _SAMPLING_BUCKETS)
    )
    histogram_df = materialize(bucketed_df.groupBy(label_col, "_bucket").count())
    minority_size = (
        histogram_df.groupBy(label_col)
        .agg(F.sum("count").alias("size"))
        .agg(F.min("size"))
        .first()[0]
        or 0
    )
    preceding_window = (
        Window.partitionBy(label_col)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_quota = minority_size - coalesce_zero(
        F.sum("count").over(preceding_window)
    )
    quotas_df = histogram_df.select(
        label_col,
        "_bucket",
        remaining_quota.alias("_room"),
        (remaining_quota >= F.col("count")).alias("_whole"),
    )
    eligible_df = join_lookup(
        bucketed_df,
        quotas_df.filter(F.col("_room") > 0),
        [label_col, "_bucket"],
        "inner",
    )
    boundary_df = add_group_row_index(
        materialize(eligible_df.filter(~F.col("_whole"))),
        [label_col],
        ["_draw", *keys],
        "_place",
    )
    return union_by_name(
        [
            eligible_df.filter("_whole"),
            boundary_df.filter(F.col("_place") < F.col("_room")),
        ]
    ).select(*df.columns)
