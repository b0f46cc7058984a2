"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Applied to externally created sessions before the library's first write, unless the caller has already set them.
EXECUTION_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM never JIT-compiles methods over 8,000 bytes, and code generated for dozens of columns reaches that size.
    # With this limit Spark splits such code into small methods, which run several times faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

RECOMMENDED_SETTINGS = {
    **EXECUTION_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A task that writes a few partitions keeps a file open for each instead of sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "6",
    # Recording a Python call site for every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8


def start_session(
    app_name: str = "slatewise", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Master, memory and partition counts come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = EXECUTION_SETTINGS
) -> None:
    """Apply the settings that are still unset. They are never reverted, so running queries see a stable config."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs in a thread pool, so that small stages do not leave executors idle."""
    apply_default_settings(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
