"""Generic DataFrame utilities for joining, repartitioning, reshaping and cleaning."""

import json
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.functions.numeric import to_indicator
from slatewise.sources.delimited import quote_column_name
from slatewise.sources.folders import file_size, materialize

# Broadcast limits for materialized tables. Compressed size understates memory use, so the row count is capped too.
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_BROADCAST_ROWS = 2_000_000
_SMALL_TABLE_THRESHOLD = 2**20

# Approximate number of log rows that a single task should sort.
ROWS_PER_TASK = 250_000


def is_broadcastable(materialized_df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and a materialized table is small enough to broadcast."""
    spark = materialized_df.sparkSession
    total_bytes = 0
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    for file in materialized_df.inputFiles():
        total_bytes += file_size(spark, file)
        if total_bytes > MAX_BROADCAST_BYTES:
            return False
    return (
        0 < total_bytes <= _SMALL_TABLE_THRESHOLD
        or materialized_df.count() <= MAX_BROADCAST_ROWS
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small materialized table, for joins whose other side may be heavily skewed.

    Larger tables are shuffled, and adaptive query execution (AQE) splits the skewed partitions. AQE can do this
    for a materialized table, but not for the direct output of an aggregation on the join key.
    """
    return (
        F.broadcast(materialized_df)
        if is_broadcastable(materialized_df)
        else materialized_df
    )


def lookup_table(table: DataFrame) -> DataFrame:
    """Materialize a derived table so that its size is known, and add a broadcast hint if it is small."""
    return broadcast_if_small(materialize(table))


def prepare_lookup_tables(
    materialized_df: DataFrame, subsets: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Prepare subsets of a materialized table for joins. If it is too large to broadcast, check each subset's size."""
    prepare = F.broadcast if is_broadcastable(materialized_df) else lookup_table
    return {name: prepare(subset_df) for name, subset_df in subsets.items()}


def join_lookup(
    fact_df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table to a single-use lookup table, prepared with ``lookup_table``."""
    return fact_df.join(
        lookup_table(table), on if isinstance(on, str) else list(on), how
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to ``spark.sql.shuffle.partitions`` ahead of a compute-heavy step.

    Spark sizes tasks by input bytes and would otherwise run such a step on only a few tasks.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_by_size(rows: DataFrame, n_rows: float, *keys: str) -> DataFrame:
    """Repartition by key, scaling the partition count with the estimated ``n_rows`` to bound each task's sort.

    AQE coalesces small partitions but does not add any, so it chooses the count only for small tables.
    """
    n_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    spark = rows.sparkSession
    default_partitions = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        rows.repartition(n_partitions, *keys)
        if n_partitions > default_partitions
        else rows.repartition(*keys)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], layout: str
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan. Unlike ``createDataFrame``, starts no Python worker."""
    records = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{layout}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records))


def explode_list(rows: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Explode an array column into one row per element, dropping rows whose array is null or empty."""
    return rows.withColumn(name or column, F.explode(column))


def count_missing(columns: Sequence[str]) -> Column:
    return reduce(add, (to_indicator(F.col(column).isNull()) for column in columns))


def filter_complete_rows(
    rows: DataFrame, columns: Sequence[str] | None = None, invert: bool = False
) -> DataFrame:
    """Return the rows with no nulls in ``columns`` or, if ``invert`` is set, those with at least one."""
    null_count = count_missing(columns or rows.columns)
    return rows.filter(null_count > 0 if invert else null_count == 0)


def fill_missing(
    rows: DataFrame, value: float, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace null and NaN in numeric columns."""
    return rows.fillna(value, list(columns) if columns else None)


def select_features(
    rows: DataFrame,
    include: Sequence[str] = (".*",),
    exclude: Sequence[str] = (),
    casts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select the columns that match a name or regex in ``include`` and none in ``exclude``, then apply ``casts``."""

    def matches(name: str, patterns: Sequence[str]) -> bool:
        return name in patterns or any(
            re.fullmatch(pattern, name) for pattern in patterns
        )

    selected_df = rows.select(
        [
            quote_column_name(name)
            for name in rows.columns
            if matches(name, include) and not matches(name, exclude)
        ]
    )
    return selected_df.withColumns(
        {
            name: F.col(quote_column_name(name)).cast(dtype)
            for name, dtype in (casts or {}).items()
        }
    )


def merge_counts(partial_counts: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum count tables that were computed on separate batches."""
    union_df = union_by_name(partial_counts)
    return union_df.groupBy(*keys).agg(
        *[
            F.sum(column).alias(column)
            for column in union_df.columns
            if column not in keys
        ]
    )


def value_distribution(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    name: str = "n_rows",
) -> DataFrame:
    """Count the occurrences of each value of each column, grouped by ``by``. Returns (attribute, value, *by, name)."""
    unpivoted_df = rows.unpivot(list(by), list(columns), "attribute", "value")
    return unpivoted_df.groupBy("attribute", "value", *by).agg(F.count("*").alias(name))


def group_concat(
    rows: DataFrame, keys: Sequence[str], column: str, order: Sequence[Column | str]
) -> DataFrame:
    """Join each group's values with spaces, in ascending ``order``. Only for bounded groups, such as impression lists."""
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(*order, F.col(column).cast("string").alias("_text")))
    )
    return rows.groupBy(*keys).agg(
        F.array_join(sorted_entries["_text"], " ").alias(column)
    )
