"""Point-in-time features describing a session's or user's interactions with each impression before the clickout.

Joining candidates to earlier events would pair every clickout of a session with every event before it.
Instead, each event emits *records* keyed by item, the impressions are interleaved with those records in time
order, and one running aggregate computes all features. The cost is linear in the size of the log.

Few candidates have any history, so the features are stored per impression list, as a map keyed by position. The
maps are joined to the lists before the lists are exploded into candidates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions import events
from slatewise.functions.lists import first_index, parse_id
from slatewise.functions.numeric import to_indicator, coalesce_zero
from slatewise.operators.candidates import add_clicked_item_context, add_list_arrays
from slatewise.operators.frames import union_by_name
from slatewise.operators.groups import OrderedGroups, Running, split_groups_by_size
from slatewise.operators.logs import filter_clickouts
from slatewise.operators.sessions import PREVIOUS_ITEMS, Sessions
from slatewise.schemas import (
    LIST_WIDTH,
    NO_ITEM,
    SESSION_ORDER,
    USER_ORDER,
    event_key,
    log_key,
)

LOCAL_COUNTS = {
    "local_interaction_image_count": (events.IMAGE,),
    "local_interaction_deals_count": (events.DEALS,),
    "local_interaction_rating_count": (events.RATING,),
    "local_interaction_clickout_count": (events.CLICKOUT,),
    "local_interaction_count": events.INTERACTIONS,
}
LOCAL_MEANS = {
    "avg_is_interacted": "is_interacted",
    "avg_liic": "local_interaction_image_count",
    "avg_lidc": "local_interaction_deals_count",
    "avg_licc": "local_interaction_clickout_count",
}
DWELL_AND_RECENCY_FEATURES = (
    "item_time_diff",
    "max_time_elapse",
    "sum_time_elapse",
    "avg_time_elapse",
)
TRAJECTORY_FEATURES = (
    "last_interact_index",
    "last_second_last_imp_idx_diff",
    "predicted_next_imp_idx",
    "imp_idx_velocity",
    "equal_last_item",
    "equal_second_last_item",
)
PREVIOUS_CLICKOUT_FEATURES = (
    "last_click_item",
    "equal_last_impressions",
    "clickout_time_diff",
    "last_click_impression",
    "last_price",
)
USER_HISTORY_FEATURES = ("is_clicked", "click_diff", "avg_is_clicked")


def _is_record(record_index: int) -> Column:
    return F.col("_entry") == record_index


def _item_bitmask(item_column: str) -> Column:
    """Hash the item to a single bit of a 64-bit mask; null if there is no item."""
    return F.when(
        F.col(item_column) != NO_ITEM,
        F.expr(f"shiftleft(1L, pmod(hash({item_column}), 64))"),
    )


def _aggregate_as_of(
    groups: OrderedGroups,
    df: DataFrame,
    record_columns: Sequence[str],
    aggregates: Mapping[str, Running],
) -> DataFrame:
    """Return the impressions in ``df`` that may have earlier records, with aggregates over those records.

    Each row emits one record per item column in ``record_columns``; use ``_is_record`` to distinguish them.
    ``_seen`` acts as a Bloom filter of all previously recorded items. An impression whose bit is not set cannot
    have a record, so it is filtered out before the sort.
    """
    impression_ids = F.coalesce(
        F.when(F.col("_seen").isNotNull(), events.get_impression_ids()), F.array()
    )
    entries_df = (
        df.select(
            "*",
            F.posexplode(F.concat(F.array(*record_columns), impression_ids)).alias(
                "_entry", "_item"
            ),
        )
        .withColumn("_is_record", F.col("_entry") < len(record_columns))
        .filter(
            _item_bitmask("_item").bitwiseAND(
                F.when(F.col("_is_record"), -1).otherwise(F.col("_seen"))
            )
            != 0
        )
    )
    # Impressions sort before the records of their own clickout, so its click does not leak into its features.
    aggregated_df = groups.before(
        entries_df, aggregates, within=["_item"], tie_break=["_is_record"]
    )
    return aggregated_df.filter(~F.col("_is_record")).withColumn(
        "impression_index", F.col("_entry") - len(record_columns)
    )


def _collect_by_position(value: Column) -> Column:
    return F.map_from_entries(F.collect_list(F.struct("impression_index", value)))


def session_item_history(sessions: Sessions) -> DataFrame:
    """Aggregate the session's earlier actions and dwell times per impression, for each clickout that has any.

    ``sessions`` must include ``impressions``. Join the result to the lists with ``attach_event_features``, then apply
    ``session_item_counts``, ``item_dwell`` and ``item_recency`` to their candidates.
    """
    groups = sessions.groups
    lagged_df = groups.lag(
        sessions.events, {"_left_item": ("item_id", 1), "_left_at": ("timestamp", 1)}
    )
    bitmask_df = groups.pin(
        groups.before(lagged_df, {"_seen": Running.bit_or(_item_bitmask("item_id"))})
    )
    # Each event ends the dwell on the previous item. A clickout's features exclude the dwell record that it emits.
    is_interaction = _is_record(0)
    dwell_time = F.when(_is_record(1), F.col("timestamp") - F.col("_left_at"))
    aggregates = {
        **{
            name: Running.sum(F.when(is_interaction & events.is_action(*actions), 1))
            for name, actions in LOCAL_COUNTS.items()
        },
        "is_interacted": Running.max(F.when(is_interaction, 1)),
        "last_touched": Running.max(F.when(is_interaction, F.col("timestamp"))),
        "longest_dwell": Running.max(dwell_time),
        "total_dwell": Running.sum(dwell_time),
        "n_dwells": Running.sum(F.when(_is_record(1), 1)),
    }
    interacted_df = _aggregate_as_of(
        groups, bitmask_df, ["item_id", "_left_item"], aggregates
    ).filter(F.col("is_interacted") == 1)
    return interacted_df.groupBy(*event_key(interacted_df)).agg(
        _collect_by_position(F.struct(*aggregates)).alias("item_history"),
        F.struct(
            *[F.sum(column).alias(column) for column in LOCAL_MEANS.values()]
        ).alias("list_totals"),
        F.max("local_interaction_image_count").alias("most_images"),
    )


def _candidate_item_history() -> Column:
    return F.try_element_at("item_history", "impression_index")


def session_item_counts(cands: DataFrame) -> DataFrame:
    """Add counts of earlier actions on the item, their means over the list, and a flag for the most image views."""
    item_history = _candidate_item_history()
    image_count = item_history["local_interaction_image_count"]
    n_impressions = F.col("number_of_impressions")
    means = {
        name: coalesce_zero(f"list_totals.{column}") / n_impressions
        for name, column in LOCAL_MEANS.items()
    }
    return cands.withColumns(
        {
            **{
                name: coalesce_zero(item_history[name])
                for name in (*LOCAL_COUNTS, "is_interacted")
            },
            "equal_max_liic": to_indicator(
                (image_count > 0) & (image_count == F.col("most_images"))
            ),
            **means,
        }
    )


def item_dwell(cands: DataFrame) -> DataFrame:
    """Add the max, total and mean dwell time: the seconds between an earlier event on the item and the next event."""
    item_history = _candidate_item_history()
    return cands.withColumns(
        {
            "max_time_elapse": item_history["longest_dwell"],
            "sum_time_elapse": item_history["total_dwell"],
            "avg_time_elapse": F.try_divide(
                item_history["total_dwell"], item_history["n_dwells"]
            ),
        }
    )


def item_recency(cands: DataFrame) -> DataFrame:
    """Add ``item_time_diff``, the seconds since the session's latest event on the item."""
    return cands.withColumn(
        "item_time_diff", F.col("timestamp") - _candidate_item_history()["last_touched"]
    )


def get_session_lists(sessions: Sessions) -> DataFrame:
    """Return the valid clickout events, with their lists parsed into arrays."""
    return add_list_arrays(sessions.events.filter(events.is_valid_clickout()))


def position_trajectory(cands: DataFrame) -> DataFrame:
    """Add features from the list positions of the three ``PREVIOUS_ITEMS``, including the extrapolated next position."""
    last_pos, second_last_pos, third_last_pos = (
        first_index("item_list", F.col(column)) for column in PREVIOUS_ITEMS
    )
    is_last, is_second_last = (
        to_indicator(F.col("item_id") == F.col(column)) for column in PREVIOUS_ITEMS[:2]
    )
    features = (
        last_pos,
        last_pos - second_last_pos,
        2 * last_pos - second_last_pos,
        last_pos - 2 * second_last_pos + third_last_pos,
        is_last,
        is_second_last,
    )
    return cands.withColumns(dict(zip(TRAJECTORY_FEATURES, features)))


def click_in_list() -> Column:
    """Return the click as a struct that sorts by time, or null if not in its list. Needs ``add_clicked_item_context``."""
    click = F.struct(*SESSION_ORDER, "clicked_item", "target_index", "target_price")
    return F.when(F.col("target_index").isNotNull(), click)


def last_click_features(click: Column) -> dict[str, Column]:
    """Return the position (25 if missing) and price of a ``click_in_list`` struct. A price of 0 (unknown) becomes null."""
    return {
        "last_click_impression": F.coalesce(click["target_index"], F.lit(LIST_WIDTH)),
        "last_price": F.nullif(click["target_price"], F.lit(0)),
    }


def add_previous_clickout_features(sessions: Sessions) -> DataFrame:
    """Extend ``get_session_lists`` with previous-clickout features and the last clicked position and price."""
    groups = sessions.groups
    lists_df = add_clicked_item_context(get_session_lists(sessions))
    lags = {
        "_item": ("clicked_item", 1),
        "_list": ("item_list", 1),
        "_time": ("timestamp", 1),
    }
    lagged_df = groups.before(
        groups.lag(lists_df, lags), {"_click": Running.max(click_in_list())}
    )
    return lagged_df.withColumns(
        {
            "last_click_item": F.coalesce("_item", F.lit(NO_ITEM)),
            "equal_last_impressions": to_indicator(
                F.col("_list") == F.col("item_list")
            ),
            "clickout_time_diff": F.col("timestamp") - F.col("_time"),
            **last_click_features(F.col("_click")),
        }
    ).drop(*lags, "_click")


def price_against_last_click(cands: DataFrame) -> DataFrame:
    """Add the difference and the ratio between a candidate's price and ``last_price``."""
    price = F.col("price")
    last_price = F.col("last_price")
    return cands.withColumns(
        {"price_diff": price - last_price, "price_ratio": price / last_price}
    )


def _find_repeated_clicks(user_groups: OrderedGroups) -> DataFrame:
    clickouts_df = user_groups.distinct().withColumn(
        "clicked_item", parse_id(F.col("reference"))
    )
    running_aggs = {
        "_number": Running.sum(F.lit(1)),
        "_seen": Running.bit_or(_item_bitmask("clicked_item")),
    }
    numbered_df = user_groups.pin(user_groups.before(clickouts_df, running_aggs))
    last_click_agg = {
        "_clicked_at": Running.max(F.when(_is_record(0), coalesce_zero("_number")))
    }
    repeats_df = _aggregate_as_of(
        user_groups, numbered_df, ["clicked_item"], last_click_agg
    ).filter(F.col("_clicked_at").isNotNull())
    click_diffs = _collect_by_position(F.col("_number") - F.col("_clicked_at") - 1)
    return repeats_df.groupBy(*event_key(repeats_df)).agg(
        click_diffs.alias("click_diffs")
    )


def build_user_item_history(log: DataFrame) -> DataFrame:
    """For each clickout showing items that its user clicked earlier in any session, count the clickouts since then.

    Join the result to the lists with ``attach_event_features``, then apply ``add_user_click_history`` to their candidates.
    """
    clickouts_df = filter_clickouts(
        log, [*event_key(log), "action_type", "reference", "impressions"]
    )
    return union_by_name(
        _find_repeated_clicks(groups)
        for groups in split_groups_by_size(
            clickouts_df, ["user_id"], [*USER_ORDER, *log_key(log)]
        )
    )


def add_user_click_history(cands: DataFrame) -> DataFrame:
    """Add whether the user clicked the item before, the number of clickouts since, and the list's share of such items."""
    click_diff = F.try_element_at("click_diffs", "impression_index")
    clicked_share = coalesce_zero(F.array_size(F.map_keys("click_diffs"))) / F.col(
        "number_of_impressions"
    )
    return cands.withColumns(
        dict(
            zip(
                USER_HISTORY_FEATURES,
                (to_indicator(click_diff.isNotNull()), click_diff, clicked_share),
            )
        )
    )
