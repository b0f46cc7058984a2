"""Event features that depend on other events in the same session.

Operators take a ``Sessions`` instance and are applied to a log with ``SessionLog(log).map(operator)``.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.functions.events import (
    CLICKOUT,
    get_action_name,
    get_event_item_id,
    is_action,
)
from slatewise.functions.numeric import to_indicator, coalesce_zero
from slatewise.operators.frames import union_by_name
from slatewise.operators.groups import OrderedGroups, Running, split_groups_by_size
from slatewise.operators.slices import SLICE_COLUMN
from slatewise.schemas import NO_ITEM, SESSION_ORDER, event_key, session_key

PREVIOUS_ITEMS = ("last_item", "second_last_item", "third_last_item")
TIME_GAPS = (
    "time_diff",
    "time_diff_diff",
    "time_diff_diff_diff",
    "time_diff_2",
    "time_diff_3",
)
SESSION_CONTEXT = (
    "last_action",
    "num_interacted_items",
    "last_item_interaction",
    "time_diff_sess_avg",
)

PART_SIZE = 1_000


@dataclass(frozen=True)
class Sessions:
    """The deduplicated events of a set of complete sessions, each ordered by timestamp, step and user."""

    events: DataFrame
    groups: OrderedGroups

    def apply(self, *operators: Callable[["Sessions"], DataFrame]) -> "Sessions":
        """Chain operators that add columns to the events. Non-skewed sessions need no additional shuffle."""
        sessions = self
        for operator in operators:
            sessions = Sessions(self.groups.pin(operator(sessions)), self.groups)
        return sessions


class SessionLog:
    """An event log partitioned by session, with skewed sessions (too large for one task) handled separately.

    Events keep their key, ``action_type``, ``reference`` and ``columns``, and gain ``action`` and ``item_id``.
    """

    def __init__(self, log: DataFrame, *columns: str):
        events_df = log.select(*event_key(log), "action_type", "reference", *columns)
        self._parts = [
            Sessions(
                groups.distinct().withColumns(
                    {"action": get_action_name(), "item_id": get_event_item_id()}
                ),
                groups,
            )
            for groups in split_groups_by_size(
                events_df, session_key(log), SESSION_ORDER
            )
        ]

    def map(self, operator: Callable[..., DataFrame], **options) -> DataFrame:
        """Apply the operator to all sessions and union the results."""
        return union_by_name(
            operator(part, **options).drop(SLICE_COLUMN) for part in self._parts
        )

    @contextmanager
    def shuffled_once(self) -> Iterator[None]:
        """Persist the events of non-skewed sessions so that all operators run inside the block reuse one shuffle."""
        cached_dfs = [
            part.events.persist() for part in self._parts if not part.groups.slices
        ]
        try:
            for events_df in cached_dfs:
                events_df.count()
            yield
        finally:
            for events_df in cached_dfs:
                events_df.unpersist()


def session_ranks(sessions: Sessions) -> DataFrame:
    """Rank events by step and by timestamp, and clickouts by descending step. Ties get the maximum rank."""
    rank_keys = {
        "step_rank": F.col("step"),
        "sess_step": F.col("timestamp"),
        "clickout_rank": F.when(is_action(CLICKOUT), -F.col("step").cast("bigint")),
    }
    return sessions.groups.count_up_to(sessions.events, rank_keys)


def previous_items(sessions: Sessions) -> DataFrame:
    """Add the item IDs of the three preceding events, using -1 if the event is missing or has no item."""
    lags = {name: ("item_id", offset) for offset, name in enumerate(PREVIOUS_ITEMS, 1)}
    return sessions.groups.lag(sessions.events, lags).fillna(
        NO_ITEM, list(PREVIOUS_ITEMS)
    )


def time_gaps(sessions: Sessions) -> DataFrame:
    """Add the gap in seconds since the previous event, its first and second differences, and the two previous gaps."""
    lags = {f"_time_{offset}": ("timestamp", offset) for offset in (1, 2, 3)}
    timestamps = [F.col(name) for name in ("timestamp", *lags)]
    gap, gap_lag_1, gap_lag_2 = (
        later - earlier for later, earlier in zip(timestamps, timestamps[1:])
    )
    gap_features = (
        gap,
        gap - gap_lag_1,
        gap - 2 * gap_lag_1 + gap_lag_2,
        gap_lag_1,
        gap_lag_2,
    )
    return (
        sessions.groups.lag(sessions.events, lags)
        .withColumns(dict(zip(TIME_GAPS, gap_features)))
        .drop(*lags)
    )


def longest_runs(sessions: Sessions, column: str = "item_id") -> DataFrame:
    """Return the length of the longest run of consecutive events per session and value of ``column``."""
    groups = sessions.groups
    lagged_df = groups.pin(groups.lag(sessions.events, {"_previous": (column, 1)}))
    is_run_start = to_indicator(~F.col(column).eqNullSafe(F.col("_previous")))
    numbered_df = groups.before(lagged_df, {"_runs": Running.sum(is_run_start)})
    run_lengths_df = numbered_df.groupBy(
        *groups.keys, column, (coalesce_zero("_runs") + is_run_start).alias("_run")
    ).count()
    return run_lengths_df.groupBy(*groups.keys, column).agg(
        F.max("count").alias("longest_run")
    )


def session_context(sessions: Sessions) -> DataFrame:
    """Add features computed from the session's history before each event.

    These are the last action, the number of distinct items, the number of distinct actions on the last item,
    and the mean time gap between events.
    """
    groups = sessions.groups
    repeats_df = groups.before(
        sessions.events,
        {"_repeats": Running.sum(F.lit(1))},
        within=["item_id", "action"],
    )
    is_new_action = to_indicator(F.col("_repeats").isNull())
    action_counts_df = groups.before(
        groups.pin(repeats_df),
        {"_known": Running.sum(is_new_action)},
        within=["item_id"],
    )
    action_counts_df = groups.pin(
        action_counts_df.withColumn("_actions", coalesce_zero("_known") + is_new_action)
    )
    lagged_df = groups.lag(
        action_counts_df,
        {"last_action": ("action", 1), "_last_actions": ("_actions", 1)},
    )
    cumulative_df = groups.before(
        lagged_df,
        {
            "_items": Running.sum(
                to_indicator(F.col("_known").isNull() & (F.col("item_id") != NO_ITEM))
            ),
            "_events": Running.sum(F.lit(1)),
            "_first": Running.min("timestamp"),
            "_latest": Running.max("timestamp"),
        },
    )
    return cumulative_df.select(
        *sessions.events.columns,
        "last_action",
        coalesce_zero("_items").alias("num_interacted_items"),
        coalesce_zero("_last_actions").alias("last_item_interaction"),
        F.try_divide(F.col("_latest") - F.col("_first"), F.col("_events") - 1).alias(
            "time_diff_sess_avg"
        ),
    )


def _build_sequences(sessions: Sessions, part_size: int | None) -> DataFrame:
    parts_df = sessions.groups.collect(
        time_gaps(sessions), ["item_id", "action", "time_diff"], "events", part_size
    )
    return parts_df.select(
        *sessions.groups.keys,
        "part",
        F.col("events.item_id").alias("item_sequence"),
        F.col("events.action").alias("action_sequence"),
        F.array_compact("events.time_diff").alias("gap_sequence"),
    )


def session_sequence_parts(sessions: Sessions, part_size: int = PART_SIZE) -> DataFrame:
    """Collect each session's items, actions and gaps into arrays, with one 0-based ``part`` per ``part_size`` events."""
    if part_size < 1:
        raise ValueError("part_size must be at least 1")
    return _build_sequences(sessions, part_size)


def session_sequences(sessions: Sessions, pad: int = 0) -> DataFrame:
    """Return one row per session with its item, action and gap sequences.

    The item and action sequences are left-padded with ``pad`` placeholders. Each row must fit in executor
    memory, so use ``session_sequence_parts`` if a session may be too large.
    """
    sequence_cols = ("item_sequence", "action_sequence", "gap_sequence")
    sequences_df = _build_sequences(sessions, None)
    if sessions.groups.slices:
        sorted_parts = F.sort_array(F.collect_list(F.struct("part", *sequence_cols)))
        sequences_df = sequences_df.groupBy(*sessions.groups.keys).agg(
            *[F.flatten(sorted_parts[name]).alias(name) for name in sequence_cols]
        )
    return sequences_df.select(
        *sessions.groups.keys,
        F.size("item_sequence").cast("bigint").alias("n_events"),
        F.concat(F.array_repeat(F.lit(NO_ITEM), pad), "item_sequence").alias(
            "item_sequence"
        ),
        F.concat(F.array_repeat(F.lit(""), pad), "action_sequence").alias(
            "action_sequence"
        ),
        "gap_sequence",
    )
