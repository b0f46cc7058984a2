"""Data profiling summaries and data quality audits for raw event logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.functions import events
from slatewise.functions.lists import parse_prices, is_full_match
from slatewise.functions.numeric import coalesce_zero
from slatewise.functions.utc import utc_date
from slatewise.operators.frames import (
    create_literal_df,
    union_by_name,
    value_distribution,
)
from slatewise.operators.items import explode_impressions
from slatewise.operators.logs import get_max_timestamp, is_within_days
from slatewise.schemas import log_key

# Theta sketches retain 2^15 hashes: exact below that cardinality, with about 0.6% error above it.
SKETCH_BITS = 15
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def daily_sessions(log: DataFrame) -> DataFrame:
    """Count the distinct active sessions per UTC date."""
    grouped_by_date = log.groupBy(*log_key(log), utc_date().alias("event_date"))
    return grouped_by_date.agg(F.count_distinct("session_id").alias("n_sessions"))


def summarize_log(log: DataFrame, lookback_days: Sequence[int] = (1, 2)) -> DataFrame:
    """Return one row with the row count, time range, and total and recent session counts. An empty log gives no rows."""
    max_timestamp = get_max_timestamp(log)
    sessions_df = log.groupBy("session_id").agg(
        F.count("*").alias("rows"),
        F.min("timestamp").alias("start"),
        F.max("timestamp").alias("timestamp"),
    )
    summary_df = sessions_df.agg(
        F.sum("rows").alias("n_rows"),
        F.min("start").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count("*").alias("n_sessions"),
        *[
            F.count_if(is_within_days(max_timestamp, days)).alias(
                f"sessions_last_{days}d"
            )
            for days in lookback_days
        ],
    )
    return summary_df.filter(F.col("n_sessions") > 0)


def approx_daily_reach(log: DataFrame) -> DataFrame:
    """Estimate the distinct sessions, users and displayed items per UTC date and across ``all`` dates.

    Only theta sketches are shuffled. They retain the smallest hashes, so row order and duplicates do not affect them.
    """
    dated_df = log.withColumn("date", utc_date())

    def build_sketch(column: str):
        return F.theta_sketch_agg(F.xxhash64(column), SKETCH_BITS)

    visit_sketches_df = dated_df.groupBy("date").agg(
        F.count("*").alias("n_rows"),
        build_sketch("session_id").alias("n_sessions"),
        build_sketch("user_id").alias("n_users"),
    )
    item_sketches_df = (
        explode_impressions(dated_df, "date")
        .groupBy("date")
        .agg(build_sketch("item_id").alias("n_items"))
    )
    period_labels = F.array(F.col("date").cast("string"), F.lit("all"))
    periods_df = union_by_name([visit_sketches_df, item_sketches_df]).withColumn(
        "period", F.explode(period_labels)
    )
    estimates = [
        F.expr(
            f"theta_sketch_estimate(theta_union_agg({name}, {SKETCH_BITS})) AS {name}"
        )
        for name in ("n_sessions", "n_users", "n_items")
    ]
    return periods_df.groupBy("period").agg(F.sum("n_rows").alias("n_rows"), *estimates)


def explode_prices(log: DataFrame, *columns: str) -> DataFrame:
    """Return one ``price`` row per impression of each valid clickout, without deduplicating the log."""
    return log.filter(events.is_valid_clickout()).select(
        *columns, F.explode(parse_prices("prices")).alias("price")
    )


def approx_price_quantiles(
    log: DataFrame, group_col: str, n_bins: int = 40
) -> DataFrame:
    """Compute the approximate price quantiles that split each group's offers into equal-frequency bins."""
    probabilities = [i / n_bins for i in range(1, n_bins)]
    quantiles_df = (
        explode_prices(log, group_col)
        .groupBy(group_col)
        .agg(
            F.count("*").alias("n_offers"),
            F.percentile_approx("price", probabilities, QUANTILE_ACCURACY).alias(
                "cuts"
            ),
        )
    )
    exploded_df = quantiles_df.select(
        group_col, "n_offers", F.posexplode("cuts").alias("place", "cut_price")
    )
    return exploded_df.select(
        group_col, (F.col("place") + 1).alias("cut_no"), "n_offers", "cut_price"
    )


def audit_clickouts(log: DataFrame) -> DataFrame:
    """Count rows by status: no impression list, masked reference, reference in the list, or reference not in it."""
    status = (
        F.when(F.col("impressions").isNull(), "no_list")
        .when(F.col("reference").isNull(), "masked")
        .when(events.is_reference_in_impressions(), "in_list")
        .otherwise("not_in_list")
    )
    return log.groupBy(*log_key(log), status.alias("verdict")).agg(
        F.count("*").alias("n_rows")
    )


def audit_negative_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the negative codes, nulls and distinct values in each numeric or string categorical column."""
    counts_df = value_distribution(
        df.select([F.col(column).cast("string") for column in columns]), columns
    )
    all_columns_df = create_literal_df(
        df.sparkSession,
        [{"attribute": column} for column in columns],
        "attribute: string",
    )
    is_negative = is_full_match("value", "-0*+[1-9][0-9]*+")
    audit_df = (
        union_by_name([counts_df, all_columns_df])
        .groupBy(F.col("attribute").alias("column_name"))
        .agg(
            coalesce_zero(F.sum(F.when(is_negative, F.col("n_rows")))).alias(
                "n_negative"
            ),
            coalesce_zero(
                F.sum(F.when(F.col("value").isNull(), F.col("n_rows")))
            ).alias("n_null"),
            F.count("value").alias("n_distinct"),
        )
    )
    return audit_df.withColumn("has_negative", F.col("n_negative") > 0)
