"""Range partitioning into slices of roughly equal size, so that no single task sorts the whole dataset.

Slice boundaries are chosen from a bounded sample and then fixed as a literal. They only affect load balancing:
results are exact for any choice of boundaries, and a retried task sees the same ones.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

SLICE_COLUMN = "_slice"

MIN_SLICE_ROWS_SETTING = "spark.slatewise.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 10_000

SAMPLES_PER_SLICE = 32
SLICES_PER_PARTITION = 4
MAX_SLICES = 16_384


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the configured row count below which splitting is not worthwhile."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def get_target_slice_rows(spark: SparkSession, n_rows: float) -> float:
    """Return the target slice size: a fraction of a shuffle partition, so that hash partitioning stays balanced."""
    n_slices = min(
        MAX_SLICES,
        SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(get_min_slice_rows(spark), n_rows / n_slices)


@dataclass(frozen=True)
class Slices:
    """A sorted array of range boundaries (``cuts``) over the columns in ``order``."""

    order: tuple[str, ...]
    cuts: Column
    n_cuts: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        n_rows: float,
        weight: str | None = None,
        size: int | None = None,
    ) -> "Slices":
        """Sample slice boundaries for about ``n_rows`` rows, targeting ``size`` rows per slice if given.

        The optional ``weight`` column holds the number of rows that each input row represents.
        """
        size = (
            max(size, n_rows / MAX_SLICES)
            if size
            else get_target_slice_rows(df.sparkSession, n_rows)
        )
        n_slices = max(2, math.ceil(n_rows / size))
        sample_rate = SAMPLES_PER_SLICE * n_slices / max(n_rows, 1)
        sample_prob = F.col(weight) * sample_rate if weight else F.lit(sample_rate)
        sample_df = (
            df.select(F.struct(*order_by).alias("point"), sample_prob.alias("chance"))
            .filter(F.rand(0) < F.col("chance"))
            .agg(F.sort_array(F.collect_list("point")).alias("points"))
        )
        stride = F.ceil(F.size("points") / n_slices)
        cuts = F.filter("points", lambda _, index: (index > 0) & (index % stride == 0))
        cuts_json, n_cuts = sample_df.select(F.to_json(cuts), F.size(cuts)).first()
        cuts_schema = ArrayType(df.select(*order_by).schema)
        return cls(
            tuple(order_by),
            F.sort_array(F.from_json(F.lit(cuts_json), cuts_schema)),
            n_cuts,
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID: the number of boundaries at or below its sort key.

        Each binary search step is a separate projection, which compiles to a plain comparison. Filter slices
        with ``between``, because a predicate on the slice ID would be pushed down with every step inlined.
        """
        slice_id = F.col(SLICE_COLUMN)
        df = df.withColumns(
            {"_slice_key": F.struct(*self.order), SLICE_COLUMN: F.lit(0)}
        )
        for stride in (2**power for power in reversed(range(self.n_cuts.bit_length()))):
            is_at_or_above_cut = F.get(self.cuts, slice_id + (stride - 1)) <= F.col(
                "_slice_key"
            )
            df = df.withColumn(
                SLICE_COLUMN, slice_id + F.when(is_at_or_above_cut, stride).otherwise(0)
            )
        return df.drop("_slice_key")

    def between(self, first_slice: int, last_slice: int) -> Column:
        """Return a predicate for rows in slices ``first_slice`` through ``last_slice``, inclusive."""
        sort_key = F.struct(*self.order)
        meets_lower_bound = (
            F.get(self.cuts, first_slice - 1) <= sort_key
            if first_slice > 0
            else F.lit(True)
        )
        return (
            meets_lower_bound & (sort_key < F.get(self.cuts, last_slice))
            if last_slice < self.n_cuts
            else meets_lower_bound
        )
