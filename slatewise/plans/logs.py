"""Jobs that ingest, clean, index and profile the session logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.functions.events import source
from slatewise.operators import logs, profiles
from slatewise.operators.frames import union_by_name
from slatewise.schemas import EVENT_KEY
from slatewise.sources.folders import child, resolve_output_folder
from slatewise.sources.tables import read_table, read_tables, stream_table
from slatewise.streaming.ingest import ingest_lines, stream_export_lines


def _read_combined_logs(spark: SparkSession, data: str) -> DataFrame:
    return logs.union_with_test_flag(*read_tables(spark, data, "train_log", "test_log"))


def ingest_session_csv(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    exports: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest CSV exports into the typed ``accepted`` table and quarantine malformed lines in ``rejected``.

    ``exports`` is a subfolder of the data folder containing CSV files with headers; if omitted, lines are read from the
    ``log_csv_lines`` table. Ingestion is incremental: rerunning with the same output loads only new files.
    """
    if exports:
        lines_df = stream_export_lines(spark, child(data, exports), files_per_batch)
    else:
        lines_df = stream_table(spark, data, "log_csv_lines", files_per_batch).filter(
            F.col("line_no") != 1
        )
    return ingest_lines(lines_df, resolve_output_folder(spark, output), poll_seconds)


def clean_session_log(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate both logs, drop clicks outside their impression list, normalise actions and parse lists and locations."""
    events_df = logs.deduplicate_events(
        logs.drop_invalid_clickouts(_read_combined_logs(spark, data))
    )
    cleaned_df = logs.parse_lists(
        logs.add_category_crosses(
            logs.split_location(logs.normalize_actions(events_df))
        )
    )
    context_cols = ("town", "country", "country_platform", "device_platform")
    return cleaned_df.select(
        source(),
        *EVENT_KEY,
        "action",
        "item_id",
        *context_cols,
        "item_list",
        "price_list",
    )


def numbered_log_chunks(
    spark: SparkSession, data: str, skip: int = 0, take: int | None = None
) -> DataFrame:
    """Union both logs with a sequential ``id`` and split into ten chunks; ``skip`` and ``take`` select a row range."""
    train_df, test_df = (
        log_df.select(*EVENT_KEY, "action_type")
        for log_df in read_tables(spark, data, "train_log", "test_log")
    )
    indexed_df = logs.union_and_chunk_logs(train_df, test_df).select(
        "id", "chunk", source(), *EVENT_KEY, "action_type"
    )
    return indexed_df.filter(
        F.col("id") >= skip
        if take is None
        else F.col("id").between(skip, skip + take - 1)
    )


def daily_sessions(spark: SparkSession, data: str) -> DataFrame:
    """Count active sessions per UTC date in each log."""
    return profiles.daily_sessions(_read_combined_logs(spark, data)).select(
        source(), "event_date", "n_sessions"
    )


def log_summary(spark: SparkSession, data: str) -> DataFrame:
    """Summarise each log's size, time range and session counts for its last day and last two days."""
    return union_by_name(
        profiles.summarize_log(read_table(spark, data, f"{split}_log")).select(
            F.lit(split).alias("source"), "*"
        )
        for split in ("train", "test")
    )


def audit_clickouts(spark: SparkSession, data: str) -> DataFrame:
    """Count the rows of each log by whether their reference appears in the impression list."""
    return profiles.audit_clickouts(_read_combined_logs(spark, data)).select(
        source(), "verdict", "n_rows"
    )


def approx_daily_reach(spark: SparkSession, data: str) -> DataFrame:
    """Compute approximate distinct counts of sessions, users and shown items in the training log, per day and overall."""
    return profiles.approx_daily_reach(read_table(spark, data, "train_log"))


def approx_city_price_quantiles(
    spark: SparkSession, data: str, bands: int = 40
) -> DataFrame:
    """Compute approximate quantiles that split each city's prices, across both logs, into equal-frequency bands."""
    return profiles.approx_price_quantiles(
        _read_combined_logs(spark, data), "city", bands
    )
