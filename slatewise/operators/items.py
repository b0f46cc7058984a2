"""Item-level statistics from session logs: clicks, impressions, engagement and coverage.

All counts are sums, so Spark pre-aggregates them map-side and a popular item shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions import events
from slatewise.functions.lists import parse_ids, parse_id
from slatewise.functions.numeric import to_indicator, coalesce_zero, int_divide
from slatewise.operators.frames import join_lookup, union_by_name
from slatewise.operators.logs import clicks
from slatewise.schemas import session_key

ENGAGEMENT_COUNTS = (
    "global_interaction_image_count",
    "global_interaction_deals_count",
    "global_interaction_count",
)
ENGAGEMENT_STATISTICS = (
    "avg_giic",
    "avg_gdc",
    "avg_gic",
    "std_giic",
    "std_gic",
    "impression_avg_prices",
)


def explode_impressions(log: DataFrame, *columns: str) -> DataFrame:
    """Explode each valid impression list into one ``item_id`` row per position, without deduplicating."""
    return log.filter(events.has_valid_impressions()).select(
        F.explode(parse_ids("impressions")).alias("item_id"), *columns
    )


def get_item_references(
    log: DataFrame, action_types: Sequence[str], *columns: str
) -> DataFrame:
    """Return the ``item_id`` of every row of the given action types that has an integer reference."""
    actions_df = log.filter(events.is_action(*action_types))
    return actions_df.select(
        parse_id(F.col("reference")).alias("item_id"), *columns
    ).filter(F.col("item_id").isNotNull())


def count_item_clicks(log: DataFrame) -> DataFrame:
    """Return ``n_clicks`` for each clicked item."""
    return clicks(log).groupBy("item_id").agg(F.count("*").alias("n_clicks"))


def count_item_views(log: DataFrame, name: str = "views") -> DataFrame:
    """Count the impressions of each item."""
    return explode_impressions(log).groupBy("item_id").agg(F.count("*").alias(name))


def compute_item_counts(log: DataFrame) -> DataFrame:
    """Compute ``n_clicks``, ``views`` and their ratio for each clicked or shown item. Supports streaming input."""
    click_and_impressions = F.array_prepend(
        F.coalesce(events.get_impression_ids(), F.array()), parse_id(F.col("reference"))
    )
    return (
        log.filter(events.is_action(events.CLICKOUT))
        .select(F.posexplode_outer(click_and_impressions).alias("place", "item_id"))
        .filter(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count_if(F.col("place") == 0).alias("n_clicks"),
            F.count_if(F.col("place") > 0).alias("views"),
        )
        .withColumn("clicks_views_ratio", F.try_divide("n_clicks", "views"))
    )


def compute_item_ctr(
    log: DataFrame, min_views: int = 5, min_clicks: int = 3
) -> DataFrame:
    """Compute counts and CTR for shown items. ``supported_ratio`` is null unless both counts exceed their minimum."""
    has_min_support = (F.col("views") > min_views) & (F.col("n_clicks") > min_clicks)
    shown_df = compute_item_counts(log).filter(F.col("views") > 0)
    return shown_df.withColumn(
        "supported_ratio", F.when(has_min_support, F.col("clicks_views_ratio"))
    )


def count_item_interactions(log: DataFrame) -> DataFrame:
    """Count, per item, the sessions that viewed its images or deals and all distinct (session, interaction type) pairs."""
    interactions_df = get_item_references(
        log, events.INTERACTIONS, *session_key(log), "action_type"
    ).distinct()
    indicators = (
        to_indicator(events.is_action(events.IMAGE)),
        to_indicator(events.is_action(events.DEALS)),
        F.lit(1),
    )
    return interactions_df.groupBy("item_id").agg(
        *[
            F.sum(indicator).alias(name)
            for name, indicator in zip(ENGAGEMENT_COUNTS, indicators)
        ]
    )


def compute_item_engagement(log: DataFrame) -> DataFrame:
    """Full outer join ``impression_count`` with ``count_item_interactions``, filling missing counts with 0."""
    joined_df = count_item_views(log, "impression_count").join(
        count_item_interactions(log), "item_id", "full"
    )
    return joined_df.select(
        "item_id",
        *[
            coalesce_zero(name).alias(name)
            for name in ("impression_count", *ENGAGEMENT_COUNTS)
        ],
    )


def engagement_statistics() -> dict[str, Column]:
    """Return aggregates over a list's candidates: the mean and standard deviation of engagement, and the mean price."""
    images, deals, interactions = ENGAGEMENT_COUNTS
    means = (F.avg(images), F.avg(deals), F.avg(interactions))
    return dict(
        zip(
            ENGAGEMENT_STATISTICS,
            (*means, F.stddev_pop(images), F.stddev_pop(interactions), F.avg("price")),
        )
    )


def add_time_weights(log: DataFrame, n_buckets: int = 10) -> DataFrame:
    """Return the clicks with their min-max scaled timestamp as ``linear_weight`` and binned as ``time_bucket``.

    Buckets are numbered from 1, but the first is merged into the second, and the latest timestamp gets its own.
    Both columns are null if all clicks have the same timestamp.
    """
    clicks_df = clicks(log)
    min_ts, max_ts = clicks_df.agg(F.min("timestamp"), F.max("timestamp")).first()
    time_span = F.lit(None if min_ts == max_ts else max_ts - min_ts).cast("bigint")
    elapsed = F.col("timestamp") - (min_ts or 0)
    bucket = F.when(
        time_span.isNotNull(),
        F.greatest(F.lit(2), int_divide(elapsed * n_buckets, time_span) + 1),
    )
    return clicks_df.withColumns(
        {"linear_weight": elapsed / time_span, "time_bucket": bucket}
    )


def compute_time_weighted_clicks(log: DataFrame, n_buckets: int = 10) -> DataFrame:
    """Return each click with a weight that increases with recency, its item's ``n_clicks``, and their product."""
    weight = F.col("time_bucket") / n_buckets
    return (
        join_lookup(add_time_weights(log, n_buckets), count_item_clicks(log), "item_id")
        .withColumns(
            {"weight_of_time": weight, "weighted_clicks": weight * F.col("n_clicks")}
        )
        .select(
            *log.columns,
            "item_id",
            "n_clicks",
            "linear_weight",
            "weight_of_time",
            "weighted_clicks",
        )
    )


def attach_clicked_item(
    log: DataFrame, items_df: DataFrame, unknown: str = "zero"
) -> DataFrame:
    """Join clicks to item columns. ``unknown`` sets whether unmatched clicks are zero-filled (``zero``) or dropped (``drop``)."""
    if unknown not in ("zero", "drop"):
        raise ValueError(f"Unknown treatment {unknown!r}; use 'zero' or 'drop'")
    item_columns = [column for column in items_df.columns if column != "item_id"]
    if unknown == "drop":
        joined_df = join_lookup(clicks(log), items_df, "item_id", "inner")
    else:
        joined_df = join_lookup(clicks(log), items_df, "item_id").fillna(
            0, item_columns
        )
    return joined_df.select(*log.columns, "item_id", *item_columns)


def get_distinct_items(log: DataFrame) -> DataFrame:
    """Return every item shown or referenced in the log, with ``is_shown`` and ``is_referenced`` flags."""
    occurrences_df = union_by_name(
        [
            explode_impressions(log).withColumn("shown", F.lit(True)),
            get_item_references(log, events.ITEM_ACTIONS).withColumn(
                "shown", F.lit(False)
            ),
        ]
    )
    return occurrences_df.groupBy("item_id").agg(
        F.bool_or("shown").alias("is_shown"),
        F.bool_or(~F.col("shown")).alias("is_referenced"),
    )


def filter_observed_items(items_df: DataFrame, log: DataFrame) -> DataFrame:
    """Return the rows of ``items_df`` whose item occurs in the log."""
    return items_df.join(get_distinct_items(log), "item_id", "left_semi")


def flag_missing_items(log: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return the log's distinct items with an ``is_missing`` flag for those that have no row in ``items_df``."""
    known_items_df = items_df.select("item_id", F.lit(False).alias("is_missing"))
    return (
        get_distinct_items(log)
        .join(known_items_df, "item_id", "left")
        .fillna(True, ["is_missing"])
    )
