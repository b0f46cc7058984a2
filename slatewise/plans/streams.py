"""Streaming jobs that update tables incrementally as log files arrive.

Each job processes the available files and returns its output table; with ``poll_seconds`` it keeps polling.
Rerunning with the same ``output`` resumes from the last checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from slatewise.functions.numeric import coalesce_zero
from slatewise.operators.candidates import explode_candidates, get_impression_lists
from slatewise.operators.frames import lookup_table
from slatewise.operators.items import compute_item_counts, count_item_clicks
from slatewise.operators.logs import get_prediction_targets, filter_recent_events
from slatewise.operators.ranking import rank_candidates
from slatewise.schemas import EVENT_KEY, SUBMISSION_SCHEMA
from slatewise.sources.batches import BatchedTable, KeyedTable
from slatewise.sources.folders import child, resolve_output_folder
from slatewise.sources.tables import read_table, stream_table
from slatewise.streaming.runner import run_stream
from slatewise.streaming.state import aggregate_daily_activity, aggregate_session_state


def _run_upsert_stream(
    updates_df: DataFrame,
    key: str,
    output: str | None,
    name: str,
    poll_seconds: int | None,
) -> DataFrame:
    spark = updates_df.sparkSession
    path = child(resolve_output_folder(spark, output), name)
    table = KeyedTable(spark, path, updates_df.schema, [key])
    run_stream(updates_df, table.upsert, f"{path}_checkpoint", "update", poll_seconds)
    return table.read()


def stream_item_counts(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert each item's clicks, impressions and click-through rate into ``item_counts``."""
    log_df = stream_table(spark, data, "train_log", files_per_batch)
    return _run_upsert_stream(
        compute_item_counts(log_df), "item_id", output, "item_counts", poll_seconds
    )


def stream_daily_sessions(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert daily session and event counts into ``daily_sessions``, handling late and duplicate rows."""
    log_df = stream_table(spark, data, "train_log", files_per_batch)
    return _run_upsert_stream(
        aggregate_daily_activity(log_df),
        "event_date",
        output,
        "daily_sessions",
        poll_seconds,
    )


def stream_session_state(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert each session's latest ranking context into ``session_state``."""
    log_df = stream_table(spark, data, "train_log", files_per_batch)
    return _run_upsert_stream(
        aggregate_session_state(log_df),
        "session_id",
        output,
        "session_state",
        poll_seconds,
    )


def stream_recommendations(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    days: float = 7,
) -> DataFrame:
    """Rank each incoming masked clickout once, by training clicks in the last ``days``; append to ``submission``."""
    popularity_df = lookup_table(
        count_item_clicks(
            filter_recent_events(read_table(spark, data, "train_log"), days)
        )
    )
    path = child(resolve_output_folder(spark, output), "submission")
    submission_table = BatchedTable(spark, path, SUBMISSION_SCHEMA)

    def write_recommendations(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = explode_candidates(batch_df).join(
            popularity_df, "item_id", "left"
        )
        submission_table.write(
            rank_candidates(candidates_df, coalesce_zero("n_clicks")), batch_id
        )

    targets_df = get_impression_lists(
        get_prediction_targets(stream_table(spark, data, "test_log", files_per_batch))
    )
    run_stream(
        targets_df.select(*EVENT_KEY, "item_list"),
        write_recommendations,
        f"{path}_checkpoint",
        poll_seconds=poll_seconds,
    )
    return submission_table.read()
