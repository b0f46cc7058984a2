"""Hadoop file system helpers, and the shared scratch directory for intermediate tables."""

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from slatewise.session import apply_default_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A write that takes this long may leave large shuffle files, and garbage collection is cheap by comparison.
SLOW_WRITE_THRESHOLD_SECONDS = 10

# Name of the scratch subdirectory for intermediate tables; ``discard_scratch`` temporarily overrides it.
_run = ContextVar("run", default=f"slatewise-{uuid.uuid4().hex}")


def child(base_dir: str, *names: str) -> str:
    """Join path components onto a directory, which may be a URI."""
    return "/".join([str(base_dir).rstrip("/"), *names])


def base_name(path: str) -> str:
    return PurePosixPath(path).name


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def file_size(spark: SparkSession, uri: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def create_empty_file(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target path must not exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


@contextmanager
def new_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique path under ``parent``, and delete any partial output there if the block raises."""
    path = child(parent, uuid.uuid4().hex)
    try:
        yield path
    except Exception:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)
        raise


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a directory. A file returns its own name, and a missing path an empty list."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="slatewise-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the current run's scratch directory on shared storage."""
    return child(_get_checkpoint_dir(spark), _run.get(), f"{label}-{uuid.uuid4().hex}")


@contextmanager
def discard_scratch(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a dedicated scratch directory, and delete it on exit.

    Results read those tables lazily, so they must be consumed or saved inside the block. Other threads are not
    affected, except those that the block starts through ``run_concurrently``.
    """
    run_id = f"slatewise-{uuid.uuid4().hex}"
    fs, scratch_dir = _get_filesystem_and_path(
        spark, child(_get_checkpoint_dir(spark), run_id)
    )
    fs.mkdirs(scratch_dir)
    token = _run.set(run_id)
    try:
        yield
    finally:
        _run.reset(token)
        fs.delete(scratch_dir, True)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, or a new scratch path for callers that only need the returned DataFrame."""
    return str(output) if output else new_scratch_path(spark, "output")


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to the scratch directory as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table supports column
    pruning and has size statistics, which Spark uses to choose a join strategy.
    """
    return _store(rows, new_scratch_path(rows.sparkSession, "table"), partition_by)


def materialize_result(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate tables it created."""
    path = new_scratch_path(spark, "table")
    with discard_scratch(spark):
        return _store(build(), path, partition_by)


class RollingCheckpoint:
    """Checkpoints for iterative jobs. Each version is materialized in ``base_dir``, or else in the scratch directory.

    Only the latest ``max_versions`` versions written by this instance are retained.
    """

    def __init__(self, base_dir: str | None = None, max_versions: int = 1):
        self._folder = base_dir
        self._keep = max_versions
        self._paths = []

    @property
    def name(self) -> str:
        """The name of the latest version."""
        return base_name(self._paths[-1])

    def store(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        spark = rows.sparkSession
        path = (
            child(self._folder, f"table-{uuid.uuid4().hex}")
            if self._folder
            else new_scratch_path(spark, "table")
        )
        materialized_df = _store(rows, path, partition_by)
        self._paths.append(path)
        if len(self._paths) > self._keep:
            fs, oldest_path = _get_filesystem_and_path(spark, self._paths.pop(0))
            fs.delete(oldest_path, True)
        return materialized_df


def _store(rows: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    apply_default_settings(rows.sparkSession)
    start_time = time.monotonic()
    rows.write.partitionBy(*partition_by).parquet(path)
    if time.monotonic() - start_time >= SLOW_WRITE_THRESHOLD_SECONDS:
        # Spark only cleans up finished shuffle files after a driver GC, which may not run for another 30 minutes.
        rows.sparkSession._jvm.System.gc()
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
