"""Idempotent ingestion of exported CSV files into a typed log. Each file is loaded exactly once across reruns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.schemas import SESSION_LOG_SCHEMA
from slatewise.sources.batches import BatchedTable
from slatewise.sources.delimited import parse_log_lines
from slatewise.sources.folders import child
from slatewise.sources.tables import batch_limit_options
from slatewise.streaming.runner import run_stream

_BYTE_ORDER_MARK = "\ufeff"


def stream_export_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of all CSV files in a directory as (file_name, line_text), skipping headers.

    Headers are detected by content rather than position, so that large files can be split across tasks.
    """
    lines_df = spark.readStream.options(**batch_limit_options(files_per_batch)).text(
        input_dir, pathGlobFilter="*.csv"
    )
    header = ",".join(SESSION_LOG_SCHEMA.names)
    is_header = F.translate("value", f'"{_BYTE_ORDER_MARK}', "") == header
    return lines_df.filter(~(F.col("value").contains("session_id") & is_header)).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line_text"),
    )


def ingest_lines(
    lines_df: DataFrame, output_dir: str, poll_seconds: int | None = None
) -> DataFrame:
    """Write a stream's valid lines to ``accepted``, and invalid lines with their error reason to ``rejected``."""
    spark = lines_df.sparkSession
    parsed_df = parse_log_lines(lines_df)
    accepted_table = BatchedTable(
        spark, child(output_dir, "accepted"), SESSION_LOG_SCHEMA
    )
    rejected_table = BatchedTable(
        spark,
        child(output_dir, "rejected"),
        parsed_df.select(*lines_df.columns, "problem").schema,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            accepted_table.write(batch_df.filter(F.col("problem").isNull()), batch_id)
            rejected_table.write(
                batch_df.filter(F.col("problem").isNotNull()), batch_id
            )
        finally:
            batch_df.unpersist()

    run_stream(
        parsed_df,
        write_batch,
        child(output_dir, "checkpoint"),
        poll_seconds=poll_seconds,
    )
    return accepted_table.read()
