"""Stateful aggregations over a session log with late, out-of-order and duplicate events.

No watermark is set, since late rows must not be dropped. The aggregates are counts and maxima, which do
not depend on arrival order. These functions return the same results on batch DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.events import get_event_item_id, is_valid_clickout
from slatewise.functions.utc import utc_date
from slatewise.operators.candidates import add_clicked_item_context, add_list_arrays
from slatewise.operators.history import last_click_features, click_in_list
from slatewise.schemas import EVENT_KEY, NO_ITEM, SESSION_ORDER


def _deduplicate_events_and_members(
    df: DataFrame, group_col: str, member: Column
) -> DataFrame:
    """Return one row per distinct ``event`` and one row per distinct non-null ``member`` in each group.

    Streaming queries do not support distinct counts, so callers count these deduplicated rows instead.
    """
    exploded_df = df.withColumn(
        "is_event", F.explode(F.lit([True, False]))
    ).withColumns(
        {
            "event": F.when(F.col("is_event"), F.struct(*EVENT_KEY)),
            "member": F.when(~F.col("is_event"), member),
        }
    )
    return exploded_df.filter(
        F.col("is_event") | F.col("member").isNotNull()
    ).dropDuplicates([group_col, "event", "member"])


def aggregate_daily_activity(log_df: DataFrame) -> DataFrame:
    """Count distinct sessions and distinct events per UTC date."""
    deduplicated_df = _deduplicate_events_and_members(
        log_df.select(*EVENT_KEY, utc_date().alias("event_date")),
        "event_date",
        F.col("session_id"),
    )
    grouped_by_date = deduplicated_df.groupBy("event_date")
    return grouped_by_date.agg(
        F.count("member").alias("n_sessions"), F.count("event").alias("n_events")
    )


def aggregate_session_state(log_df: DataFrame) -> DataFrame:
    """Compute each session's features for ranking its next clickout: counts, latest event and latest click."""
    events_df = add_clicked_item_context(add_list_arrays(log_df)).select(
        *EVENT_KEY,
        "action_type",
        get_event_item_id().alias("item_id"),
        F.when(is_valid_clickout(), click_in_list()).alias("click")
    )
    state_df = (
        _deduplicate_events_and_members(
            events_df, "session_id", F.nullif("item_id", F.lit(NO_ITEM))
        )
        .groupBy("session_id")
        .agg(
            F.count("event").alias("n_events"),
            F.count("member").alias("num_interacted_items"),
            F.max(F.struct(*SESSION_ORDER, "action_type", "item_id")).alias("last"),
            F.max("click").alias("click"),
        )
    )
    return state_df.withColumns(
        {
            "last_timestamp": F.col("last.timestamp"),
            "last_action_type": F.col("last.action_type"),
            "last_item": F.col("last.item_id"),
            "last_click_item": F.coalesce("click.clicked_item", F.lit(NO_ITEM)),
            **last_click_features(F.col("click")),
        }
    ).drop("last", "click")
