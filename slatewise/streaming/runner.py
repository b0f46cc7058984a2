"""Runs streaming queries into tables with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# State grows with the log, so keep it on disk in RocksDB and checkpoint only the changelog after each batch.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = Lock()


@contextmanager
def _use_large_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply unset state store settings. Streams copy them at startup, and batch queries ignore them."""
    with _stream_start_lock:
        unset_keys = [
            key for key in LARGE_STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, LARGE_STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
    poll_seconds: int | None = None,
) -> None:
    """Process all available input and return or, if ``poll_seconds`` is given, keep polling for more.

    The checkpoint records which files belong to each batch. After a restart Spark replays the unfinished batch
    with the same batch ID, so ``write_batch`` must be idempotent and overwrite any earlier output for that ID.
    """
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    with _use_large_state_settings(stream_df.sparkSession):
        query = writer.foreachBatch(write_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
