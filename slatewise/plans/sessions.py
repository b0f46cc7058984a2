"""Jobs that compute event-level and session-level features from the training log."""

from pyspark.sql import DataFrame, SparkSession

from slatewise.operators import logs, sessions
from slatewise.operators.sessions import SessionLog
from slatewise.schemas import EVENT_KEY
from slatewise.sources.tables import read_table, read_tables


def _read_train_sessions(spark: SparkSession, data: str) -> SessionLog:
    return SessionLog(read_table(spark, data, "train_log"))


def session_sequences(spark: SparkSession, data: str, pad: int = 0) -> DataFrame:
    """Collect each session's items, actions and time gaps in order, as input for sequence features."""
    return _read_train_sessions(spark, data).map(sessions.session_sequences, pad=pad)


def session_sequence_parts(
    spark: SparkSession, data: str, part_size: int = sessions.PART_SIZE
) -> DataFrame:
    """Collect session sequences in chunks of ``part_size`` events, for logs with sessions too long to fit in one row."""
    return _read_train_sessions(spark, data).map(
        sessions.session_sequence_parts, part_size=part_size
    )


def session_ranks(spark: SparkSession, data: str) -> DataFrame:
    """Rank events within each session by step and by time, and rank clickouts from the end of the session."""
    return (
        _read_train_sessions(spark, data)
        .map(sessions.session_ranks)
        .select(*EVENT_KEY, "step_rank", "sess_step", "clickout_rank")
    )


def previous_items(spark: SparkSession, data: str) -> DataFrame:
    """Return each event's item and the items of the previous three events as lag features."""
    return (
        _read_train_sessions(spark, data)
        .map(sessions.previous_items)
        .select(*EVENT_KEY, "item_id", *sessions.PREVIOUS_ITEMS)
    )


def time_gaps(spark: SparkSession, data: str) -> DataFrame:
    """Compute the seconds since the previous event, lagged gaps and changes between gaps for each event."""
    return (
        _read_train_sessions(spark, data)
        .map(sessions.time_gaps)
        .select(*EVENT_KEY, *sessions.TIME_GAPS)
    )


def longest_runs(spark: SparkSession, data: str) -> DataFrame:
    """Compute the longest run of consecutive events on each item within each session."""
    return _read_train_sessions(spark, data).map(sessions.longest_runs)


def session_context(spark: SparkSession, data: str) -> DataFrame:
    """Summarise the session history before each clickout: last action, activity counts and event timing."""
    return logs.filter_clickouts(
        _read_train_sessions(spark, data).map(sessions.session_context),
        [*EVENT_KEY, *sessions.SESSION_CONTEXT],
    )


def event_time_features(spark: SparkSession, data: str) -> DataFrame:
    """Compute each event's UTC date and time parts, log-transformed step number and platform UTC offset."""
    log_df, time_zones_df = read_tables(spark, data, "train_log", "platform_zones")
    events_df = logs.add_platform_utc_offset(
        logs.add_log1p(logs.add_time_parts(logs.deduplicate_events(log_df)), "step"),
        time_zones_df,
    )
    return events_df.select(
        *EVENT_KEY,
        "utc_month",
        "utc_day",
        "utc_hour",
        "hour_bucket",
        "step_log",
        "utc_offset_hours"
    )


def filter_features(spark: SparkSession, data: str) -> DataFrame:
    """Extract the filter count and selected filter flags for each event with active search filters."""
    features_df = logs.extract_filter_features(read_table(spark, data, "train_log"))
    return logs.deduplicate_events(
        features_df.select(*EVENT_KEY, "num_filters", *logs.FILTER_FLAGS, "nights")
    )
