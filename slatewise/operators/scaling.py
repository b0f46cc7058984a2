"""Feature scaling: standardization, L2 normalization, rank transforms and binning."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.numeric import erfinv, to_indicator, int_divide, safe_divide
from slatewise.operators.frames import join_lookup, union_by_name
from slatewise.operators.groups import add_group_row_index
from slatewise.operators.ordering import add_row_index, add_running_totals
from slatewise.sources.folders import materialize

# Ranks are scaled to [-limit, limit], strictly inside (-1, 1), to keep the inverse error function finite.
GAUSS_RANK_LIMIT = 1 - 1e-9


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding the mean and standard deviation of each non-constant fitted column."""

    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], sample: bool = False
    ) -> "Scaler":
        """Fit on non-null values in one pass, using the population standard deviation unless ``sample`` is set."""
        stddev_func = "stddev_samp" if sample else "stddev_pop"
        # Floating-point error can give a constant column a tiny standard deviation, so compare min and max instead.
        agg_exprs = [
            f"IF(min({c}) < max({c}), array(avg({c}), {stddev_func}({c})), NULL)"
            for c in columns
        ]
        stats_row = df.selectExpr(*agg_exprs).first()
        return cls(
            {
                column: tuple(stats)
                for column, stats in zip(columns, stats_row)
                if stats and stats[1] > 0
            }
        )

    def z_score(self, column: str, default: float | None = 0.0) -> Column:
        """Return the column's z-score, or ``default`` if the column had no variance when fitted."""
        if column not in self.moments:
            return F.lit(default).cast("double")
        mean, stddev = self.moments[column]
        return (F.col(column) - mean) / stddev


def standardize(
    train: DataFrame, df: DataFrame, columns: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Convert columns of ``df`` to z-scores fitted on ``train``. With a ``prefix``, the original columns are kept."""
    scaler = Scaler.fit(train, columns)
    return df.withColumns(
        {prefix + column: scaler.z_score(column) for column in columns}
    )


def l2_normalize(
    df: DataFrame, columns: Sequence[str], output_cols: Sequence[str] | None = None
) -> DataFrame:
    """Scale each row's columns to unit L2 norm, in place or as ``output_cols``. All-zero rows remain zero."""
    norm = F.sqrt(sum(F.col(column) * F.col(column) for column in columns))
    normalized_cols = {
        name: safe_divide(column, "_length")
        for name, column in zip(output_cols or columns, columns)
    }
    return df.withColumn("_length", norm).withColumns(normalized_cols).drop("_length")


def binarize_above_mean(
    df: DataFrame, column: str, output_col: str, otherwise: int = 0
) -> DataFrame:
    """Add ``output_col``, set to 1 where ``column`` is strictly above its global mean and ``otherwise`` elsewhere."""
    mean = df.agg(F.greatest(F.avg(column), F.min(column))).first()[0]
    return df.withColumn(
        output_col, F.when(F.col(column) > F.lit(mean), 1).otherwise(otherwise)
    )


def add_gauss_rank(
    df: DataFrame, column: str, rank_col: str, tie_break_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the 0-based rank of each non-null value and ``rg_<column>``, its RankGauss transform."""
    df = materialize(df)
    ranked_df, n_rows = add_row_index(
        df.filter(F.col(column).isNotNull()), [column, *tie_break_cols], rank_col
    )
    centred_rank = (
        (2 * F.col(rank_col) - (n_rows - 1)) / max(n_rows - 1, 1) * GAUSS_RANK_LIMIT
    )
    scaled_df = ranked_df.withColumn("_centred", centred_rank).withColumn(
        f"rg_{column}", erfinv(F.col("_centred"))
    )
    return union_by_name(
        [scaled_df.drop("_centred"), df.filter(F.col(column).isNull())]
    )


def compute_quantile_bins(
    df: DataFrame, group_col: str, column: str, q: int = 40
) -> DataFrame:
    """Split each group's distinct values into up to ``q`` equal-frequency bins.

    Return one row per group and value, with ``<column>_bin`` and a dense (group, bin) code ``<group_col>_<column>_bin``.
    """
    values_df = materialize(df.select(group_col, column).distinct())
    group_sizes_df = materialize(
        values_df.groupBy(group_col).agg(F.count("*").alias("_n"))
    )
    n_bins = F.least(F.col("_n"), F.lit(q))
    # No bin is empty, so each group's codes can be offset by the total bin count of the preceding groups.
    group_sizes_df, _ = add_running_totals(
        group_sizes_df, [group_col], {"_codes_so_far": n_bins}
    )
    ranked_df = add_group_row_index(values_df, [group_col], [column], "_rank")
    is_above_min = to_indicator(F.col("_rank") > 0)
    bin_index = is_above_min * int_divide(
        F.col("_rank") * n_bins - 1, F.greatest(F.col("_n") - 1, F.lit(1))
    )
    return join_lookup(ranked_df, group_sizes_df, group_col, "inner").select(
        group_col,
        column,
        bin_index.cast("int").alias(f"{column}_bin"),
        (F.col("_codes_so_far") - n_bins + bin_index).alias(
            f"{group_col}_{column}_bin"
        ),
    )
