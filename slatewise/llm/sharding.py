"""Hilbert curve sharding on multiple columns, so that a filter on any of them can skip most files.

Each column is quantised by rank, which spreads skewed and string values evenly and preserves their order. Rows are
sorted by Hilbert index and split into equal-sized shards. Only built-in Spark
functions are used.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from slatewise.functions.numeric import int_divide
from slatewise.operators.ordering import add_row_index, add_running_totals
from slatewise.operators.slices import SLICE_COLUMN, Slices
from slatewise.session import run_concurrently
from slatewise.sources.delimited import quote_column_name
from slatewise.sources.folders import child, materialize


def _compute_cell_boundaries(
    df: DataFrame, column: str, bits: int
) -> tuple[Slices, list[int]]:
    """Return the lower bounds and ids of non-empty cells. The fraction of rows below a value determines its cell."""
    counts = materialize(df.groupBy(column).agg(F.count("*").alias("n")))
    running_counts, totals = add_running_totals(
        counts, [column], {"so_far": F.col("n")}
    )
    cell = int_divide(
        (F.col("so_far") - F.col("n")) * 2**bits, max(totals["so_far"], 1)
    )
    boundaries = running_counts.groupBy(cell.alias("cell")).agg(
        F.min(F.struct(column)).alias("least")
    )
    sorted_boundaries = F.sort_array(F.collect_list(F.struct("cell", "least")))
    cells, bounds_json = boundaries.agg(
        sorted_boundaries["cell"], F.to_json(sorted_boundaries["least"])
    ).first()
    lower_bounds = F.from_json(F.lit(bounds_json), ArrayType(df.select(column).schema))
    # Keep one comparison even for empty input, or Spark would inline the constant cell into every Hilbert index step.
    return Slices((column,), lower_bounds, max(len(cells), 1)), cells


def quantize_by_rank(df: DataFrame, columns: Sequence[str], bits: int) -> DataFrame:
    """Replace each column with its cell id, from 0 to ``2^bits - 1``, using exact global ranks. Nulls sort first."""
    jobs = [
        lambda column=column: _compute_cell_boundaries(df, column, bits)
        for column in columns
    ]
    quantized = df
    for column, (boundaries, cells) in zip(
        columns, run_concurrently(df.sparkSession, jobs)
    ):
        cell = F.get(
            F.from_json(F.lit(str([0, *cells])), "array<bigint>"), SLICE_COLUMN
        )
        quantized = (
            boundaries.assign(quantized).withColumn(column, cell).drop(SLICE_COLUMN)
        )
    return quantized


def add_hilbert_index(
    df: DataFrame, axes: Sequence[str], bits: int, output_column: str
) -> DataFrame:
    """Replace the cell coordinate columns with the cell's Hilbert index (Skilling, 2004).

    Each inversion or swap of the low bits is a separate projection, which keeps the expressions small.
    """
    if len(axes) == 1:
        return df.withColumnRenamed(axes[0], output_column)
    first_axis = F.col(axes[0])
    for level in reversed(range(1, bits)):
        low_mask = 2**level - 1
        df = df.withColumn(
            axes[0],
            first_axis.bitwiseXOR(F.getbit(first_axis, F.lit(level)) * low_mask),
        )
        for axis in axes[1:]:
            in_upper_half = F.getbit(axis, F.lit(level)) == 1
            swap_mask = F.when(in_upper_half, 0).otherwise(
                first_axis.bitwiseXOR(F.col(axis)).bitwiseAND(low_mask)
            )
            new_first_axis = first_axis.bitwiseXOR(
                F.when(in_upper_half, low_mask).otherwise(swap_mask)
            )
            df = df.withColumns(
                {axes[0]: new_first_axis, axis: F.col(axis).bitwiseXOR(swap_mask)}
            )

    interleaved_bits = [
        F.shiftleft(F.getbit(axis, F.lit(level)).cast("bigint"), level * len(axes) + i)
        for i, axis in enumerate(reversed(axes))
        for level in range(bits)
    ]
    df = df.withColumn(
        output_column,
        reduce(lambda left, right: left.bitwiseOR(right), interleaved_bits),
    ).drop(*axes)
    # The interleaved bits are the index in Gray code, so convert them to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            output_column,
            F.col(output_column).bitwiseXOR(F.shiftright(output_column, shift)),
        )
    return df


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    ties: Sequence[str] = (),
    bits: int = 8,
) -> DataFrame:
    """Add or overwrite ``curve`` (the Hilbert index), ``shard`` and ``slot`` (the 0-based position in the shard).

    Shard row counts differ by at most one, even if all rows fall into one cell. Rows within a cell are ordered by
    ``ties``; duplicate rows get adjacent slots. Nulls sort first. Empty input produces empty output.
    """
    if not (1 <= bits <= 16 and 0 < bits * len(dimensions) <= 63 and n_shards > 0):
        raise ValueError(
            "Use at least one shard, and 1 to 16 bits per dimension that add up to at most 63"
        )
    axes = {
        f"axis_{i}": F.col(quote_column_name(name)) for i, name in enumerate(dimensions)
    }
    tie_breakers = {
        f"tie_{i}": F.col(quote_column_name(name)) for i, name in enumerate(ties)
    }
    # Materialising makes this id stable, which lets the sort split any number of duplicate rows across tasks.
    tie_breakers["copy"] = F.monotonically_increasing_id()
    keys = [value.alias(name) for name, value in (axes | tie_breakers).items()]
    keyed_df = materialize(df.select(F.struct("*").alias("row"), *keys))

    hilbert_df = add_hilbert_index(
        quantize_by_rank(keyed_df, list(axes), bits), list(axes), bits, "curve"
    )
    indexed_df, n_rows = add_row_index(hilbert_df, ["curve", *tie_breakers], "place")
    shard = int_divide(F.col("place").cast("decimal(19, 0)") * n_shards, max(n_rows, 1))
    shard_start = int_divide(
        shard.cast("decimal(10, 0)") * n_rows + (n_shards - 1), n_shards
    )
    new_columns = {
        "curve": F.col("curve"),
        "shard": shard.cast("int"),
        "slot": F.col("place") - shard_start,
    }
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in new_columns
    ]
    return indexed_df.select(
        *passthrough_columns,
        *[value.alias(name) for name, value in new_columns.items()],
    )


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count and per-dimension min/max statistics, for data skipping."""
    bounds = [
        agg_fn(quote_column_name(name)).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def write_shards(sharded: DataFrame, dimensions: Sequence[str], path: str) -> DataFrame:
    """Write ``shards/shard=<n>/`` in Hilbert order, and ``bounds/``, to a new directory; return the rows read back.

    A large shard is written by multiple tasks, and each file covers a contiguous range of the curve.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(child(path, "shards"))
    written_df = sharded.sparkSession.read.schema(sharded.schema).parquet(
        child(path, "shards")
    )
    compute_shard_bounds(written_df, dimensions).write.parquet(child(path, "bounds"))
    return written_df
