"""Skew-tolerant window functions.

A window sends each group to a single task, which fails when a bot session or a shared account makes up a large
part of the log. ``split_groups_by_size`` detects these skewed groups from a sample and separates them. Regular
groups use plain windows. Skewed groups are split into slices: the window runs per slice, and its result is merged
with an aggregate of the preceding slices. Both paths return the same rows, so sampling never affects the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from slatewise.functions.numeric import coalesce_zero, int_divide
from slatewise.operators.frames import repartition_by_size, union_by_name
from slatewise.operators.slices import (
    SAMPLES_PER_SLICE,
    SLICE_COLUMN,
    Slices,
    get_min_slice_rows,
    get_target_slice_rows,
)
from slatewise.sources.folders import materialize


@dataclass(frozen=True)
class Running:
    """A running aggregate that can be computed per slice. ``aggregate`` must also merge its own partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column | str) -> "Running":
        return cls(
            value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
        )

    @classmethod
    def max(cls, value: Column | str) -> "Running":
        return cls(value, F.max, F.greatest)

    @classmethod
    def min(cls, value: Column | str) -> "Running":
        return cls(value, F.min, F.least)

    @classmethod
    def bit_or(cls, value: Column | str) -> "Running":
        return cls(
            value,
            F.bit_or,
            lambda left, right: F.coalesce(left.bitwiseOR(right), left, right),
        )


@dataclass(frozen=True)
class OrderedGroups:
    """``rows`` grouped by the non-null ``keys`` and sorted in ascending ``order``. Skewed groups have ``slices``.

    The methods accept any DataFrame derived from ``rows`` that retains those columns. ``n_rows`` is an estimated row
    count that determines the number of partitions for regular groups.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    slices: Slices | None = None
    n_rows: float = 0

    def pin(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` if groups are sliced. Call between dependent steps: a sliced step reads its input twice."""
        return materialize(df) if self.slices else df

    def distinct(self) -> DataFrame:
        """Deduplicate rows on the key and order columns.

        For regular groups, all subsequent windows reuse this shuffle. A skewed group may consist of
        duplicates, so these are dropped before the shuffle.
        """
        dedup_columns = [*self.keys, *self.order]
        if self.slices:
            return materialize(self._sliced(self.rows.dropDuplicates(dedup_columns)))
        return repartition_by_size(self.rows, self.n_rows, *self.keys).dropDuplicates(
            dedup_columns
        )

    def before(
        self,
        df: DataFrame,
        aggregates: Mapping[str, Running],
        within: Sequence[str] = (),
        tie_break: Sequence[str] = (),
    ) -> DataFrame:
        """Add running aggregates over the group's preceding rows; they are null if there is nothing to aggregate.

        ``within`` adds non-null partition columns, and ``tie_break`` adds sort columns.
        """
        group_keys = [*self.keys, *within]
        preceding_rows = self._window(group_keys, tie_break).rowsBetween(
            Window.unboundedPreceding, -1
        )
        local_aggs = {
            name: agg.aggregate(agg.value).over(preceding_rows)
            for name, agg in aggregates.items()
        }
        if not self.slices:
            return df.withColumns(local_aggs)

        sliced_df = self._sliced(df)
        carry_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
        preceding_slices = (
            Window.partitionBy(*group_keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = (
            sliced_df.groupBy(*group_keys, SLICE_COLUMN)
            .agg(
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in carry_aggs.items()
                ]
            )
            .withColumns(
                {
                    name: agg.aggregate(name).over(preceding_slices)
                    for name, agg in carry_aggs.items()
                }
            )
            .dropna(how="all", subset=list(carry_aggs))
        )
        merged_aggs = {
            name: agg.combine(F.col(name), F.col(f"_carried_{name}"))
            for name, agg in aggregates.items()
        }
        joined_df = sliced_df.withColumns(local_aggs).join(
            carry_df, [*group_keys, SLICE_COLUMN], "left"
        )
        return joined_df.withColumns(merged_aggs).select(*df.columns, *aggregates)

    def index(self, df: DataFrame, name: str) -> DataFrame:
        """Add a zero-based row index within each group."""
        return self.before(df, {name: Running.sum(F.lit(1))}).withColumn(
            name, coalesce_zero(name)
        )

    def lag(self, df: DataFrame, lags: Mapping[str, tuple[str, int]]) -> DataFrame:
        """For each ``name: (column, offset)``, add the column's value from ``offset`` rows earlier, or null."""
        window = self._window(self.keys)
        local_lags = {
            name: F.lag(column, offset).over(window)
            for name, (column, offset) in lags.items()
        }
        if not self.slices:
            return df.withColumns(local_lags)

        sliced_df = self._sliced(df)
        columns = sorted({column for column, _ in lags.values()})
        preceding_df = self._rows_before_slice(
            sliced_df, columns, depth=max(offset for _, offset in lags.values())
        )
        row_number = F.col("_place")
        merged_lags = {
            name: F.when(row_number > offset, F.col(name)).otherwise(
                F.get("_earlier", offset - row_number)[column]
            )
            for name, (column, offset) in lags.items()
        }
        numbered_df = sliced_df.withColumns(
            {**local_lags, "_place": F.row_number().over(window)}
        )
        return (
            numbered_df.join(preceding_df, [*self.keys, SLICE_COLUMN], "left")
            .withColumns(merged_lags)
            .select(*df.columns, *lags)
        )

    def count_up_to(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """For each expression, count the group's rows with a value <= the current row's; null if that value is null."""
        if not self.slices:
            group_window = Window.partitionBy(*self.keys)
            counts = {
                name: F.count(value).over(group_window.orderBy(value))
                for name, value in values.items()
            }
            return df.withColumns(
                {
                    name: F.when(values[name].isNotNull(), counts[name])
                    for name in values
                }
            )

        # Ties cannot be split across slices, so count each distinct value first and join the cumulative count back.
        ranked_df = df
        for name, value in values.items():
            value_counts_df = materialize(
                df.filter(value.isNotNull())
                .groupBy(*self.keys, value.alias("_value"))
                .count()
            )
            splits = split_groups_by_size(value_counts_df, self.keys, ["_value"])
            cumulative_df = union_by_name(
                split.before(split.rows, {"_lower": Running.sum("count")})
                for split in splits
            )
            counts = cumulative_df.select(
                *self.keys,
                "_value",
                (coalesce_zero("_lower") + F.col("count")).alias(name),
            )
            ranked_df = ranked_df.withColumn("_value", value).join(
                counts, [*self.keys, "_value"], "left"
            )
        return ranked_df.select(*df.columns, *values)

    def collect(
        self,
        df: DataFrame,
        columns: Sequence[str],
        name: str,
        part_size: int | None = None,
    ) -> DataFrame:
        """Collect each group's rows into ordered arrays of bounded length, one per ``part`` of the group.

        With ``part_size``, parts hold up to that many rows and are numbered from 0. Otherwise they are the group's
        slices, which may differ between runs.
        """
        if part_size:
            df = self.index(self.pin(df), "_index")
            part = int_divide(F.col("_index"), part_size).cast("int")
        else:
            df, part = (
                (self._sliced(df), F.col(SLICE_COLUMN))
                if self.slices
                else (df, F.lit(0))
            )
        entry = F.struct(
            F.struct(*self.order).alias("place"), F.struct(*columns).alias("row")
        )
        return df.groupBy(*self.keys, part.alias("part")).agg(
            F.sort_array(F.collect_list(entry))["row"].alias(name)
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        return df if SLICE_COLUMN in df.columns else self.slices.assign(df)

    def _window(
        self, group_keys: Sequence[str], tie_break: Sequence[str] = ()
    ) -> WindowSpec:
        return Window.partitionBy(
            *group_keys, *([SLICE_COLUMN] if self.slices else [])
        ).orderBy(*self.order, *tie_break)

    def _rows_before_slice(
        self, sliced_df: DataFrame, columns: Sequence[str], depth: int
    ) -> DataFrame:
        """Return the ``depth`` rows preceding each slice of a group as the array ``_earlier``, nearest first."""
        desc_window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            *[F.desc(column) for column in self.order]
        )
        tails_df = (
            sliced_df.withColumn("_from_end", F.row_number().over(desc_window))
            .filter(F.col("_from_end") <= depth)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(
                F.sort_array(F.collect_list(F.struct("_from_end", *columns))).alias(
                    "_tail"
                )
            )
        )
        # Every slice has at least one row, so looking back ``depth`` slices is enough.
        preceding_slices = (
            Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN).rowsBetween(-depth, -1)
        )
        preceding_rows = F.slice(
            F.flatten(F.reverse(F.collect_list("_tail").over(preceding_slices))),
            1,
            depth,
        )
        return tails_df.select(
            *self.keys, SLICE_COLUMN, preceding_rows.alias("_earlier")
        )


def split_groups_by_size(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[OrderedGroups]:
    """Return the regular groups, followed by any skewed groups that are too large for a single task."""
    spark = df.sparkSession
    group_hash = f"xxhash64({', '.join(keys)})"
    fraction = min(1.0, SAMPLES_PER_SLICE / get_min_slice_rows(spark))
    sample_df = df.select(*keys).sample(fraction, seed=0)
    sizes_df = sample_df.groupBy(F.expr(group_hash).alias("group")).agg(
        (F.count("*") / fraction).alias("size")
    )
    total_rows, max_group_size = sizes_df.agg(
        coalesce_zero(F.sum("size")), coalesce_zero(F.max("size"))
    ).first()
    skew_threshold = get_target_slice_rows(spark, total_rows)
    # Safe to collect: each skewed group is larger than a slice, so there are fewer of them than slices.
    skewed_groups = (
        sizes_df.filter(F.col("size") > skew_threshold).collect()
        if max_group_size > skew_threshold
        else []
    )
    if not skewed_groups:
        return [OrderedGroups(df, keys, order, n_rows=total_rows)]

    is_skewed = F.expr(
        f"{group_hash} IN ({', '.join(f'{row.group}L' for row in skewed_groups)})"
    )
    n_skewed_rows = sum(row.size for row in skewed_groups)
    slices = Slices.of(df.filter(is_skewed), [*keys, *order], n_skewed_rows)
    regular_groups = OrderedGroups(
        df.filter(~is_skewed), keys, order, n_rows=total_rows - n_skewed_rows
    )
    return [regular_groups, OrderedGroups(df.filter(is_skewed), keys, order, slices)]


def add_group_row_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row index within each group. The input is read more than once."""
    return union_by_name(
        groups.index(groups.rows, name)
        for groups in split_groups_by_size(df, keys, order)
    )
