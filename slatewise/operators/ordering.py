"""Global row numbers, running totals and row ranges without a single-partition sort.

Rows are range-partitioned into slices. Each slice is sorted independently and offset by the totals of the
preceding slices. Only those totals, one row per slice, are collected to the driver. The input is read more
than once, so ``materialize`` it first unless it is a plain scan.
"""

import json
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewise.operators.slices import SLICE_COLUMN, Slices
from slatewise.sources.folders import materialize


def _compute_slice_offsets(
    df: DataFrame, slices: Slices, counts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, list[int]]]:
    """Return the rows with their slice ID and, per count, each slice's starting offset followed by the grand total."""
    sliced_df = slices.assign(df)
    totals_df = sliced_df.groupBy(SLICE_COLUMN).agg(
        *[F.sum(count).alias(name) for name, count in counts.items()]
    )
    totals_by_slice = {row[SLICE_COLUMN]: row.asDict() for row in totals_df.collect()}
    slice_ids = range(slices.n_cuts + 1)
    return sliced_df, {
        name: list(
            accumulate(
                (
                    totals_by_slice.get(slice_id, {}).get(name, 0)
                    for slice_id in slice_ids
                ),
                initial=0,
            )
        )
        for name in counts
    }


def _running(count: Column, offsets: list[int], order_by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), SLICE_COLUMN
    ) + F.sum(count).over(window)


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    counts: Mapping[str, Column],
    weight: str | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Add an inclusive running total for each non-null integer count, and also return the grand totals."""
    n_rows = (df.agg(F.sum(weight)).first()[0] or 0) if weight else df.count()
    sliced_df, offsets = _compute_slice_offsets(
        df, Slices.of(df, order_by, n_rows, weight), counts
    )
    running_totals = {
        name: _running(count, offsets[name], order_by) for name, count in counts.items()
    }
    return sliced_df.withColumns(running_totals).drop(SLICE_COLUMN), {
        name: offsets[name][-1] for name in counts
    }


def add_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a consecutive 0-based index to rows that are unique on ``order_by``, and also return the row count."""
    numbered_df, totals = add_running_totals(df, order_by, {output_col: F.lit(1)})
    return numbered_df.withColumn(output_col, F.col(output_col) - 1), totals[output_col]


def add_row_index_with_duplicates(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a row index like ``add_row_index``, allowing any number of duplicate rows.

    Duplicates are collapsed into a count and expanded again at the end. To limit skew, a count of n is split
    into about sqrt(n) chunks, which can be assigned to different slices.
    """
    n_copies = F.col("_copies")
    chunk_size = F.ceil(F.sqrt("_copies"))
    chunks_df = materialize(
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_start", F.explode(F.sequence(F.lit(0), n_copies - 1, chunk_size)))
        .withColumn("_copies", F.least(chunk_size, n_copies - F.col("_start")))
    )
    cumulative_df, totals = add_running_totals(
        chunks_df, [*order_by, "_start"], {"_end": F.col("_copies")}, weight="_copies"
    )
    indices = F.sequence(F.col("_end") - F.col("_copies"), F.col("_end") - 1)
    return (
        cumulative_df.select(*df.columns, F.explode(indices).alias(output_col)),
        totals["_end"],
    )


def select_row_range(
    df: DataFrame, order_by: Sequence[str], offset: int, limit: int
) -> DataFrame:
    """Return up to ``limit`` rows after skipping the first ``offset`` rows in ``order_by`` order.

    Slices fully inside the range are only filtered. Just the one or two boundary slices are sorted.
    """
    n_rows = df.count()
    if offset == 0 and limit >= n_rows:
        return df
    slices = Slices.of(df, order_by, n_rows)
    end = offset + limit
    slice_offsets = _compute_slice_offsets(df, slices, {"rows": F.lit(1)})[1]["rows"]
    first_slice, last_slice = (
        min(bisect_right(slice_offsets, index) - 1, slices.n_cuts)
        for index in (offset, end)
    )
    boundary_df = (
        slices.assign(
            df.filter(
                slices.between(first_slice, first_slice)
                | slices.between(last_slice, last_slice)
            )
        )
        .withColumn("_place", _running(F.lit(1), slice_offsets, order_by))
        .filter(F.col("_place").between(offset + 1, end))
        .select(*df.columns)
    )
    return (
        boundary_df.union(df.filter(slices.between(first_slice + 1, last_slice - 1)))
        if last_slice - first_slice > 1
        else boundary_df
    )
