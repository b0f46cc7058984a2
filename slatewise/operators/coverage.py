"""Measure how well the fitted feature state covers a new log, to detect drift and decide when to refit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.events import get_impression_ids
from slatewise.operators.feature_state import FeatureState
from slatewise.operators.features import CATEGORIES
from slatewise.operators.frames import join_lookup, union_by_name
from slatewise.operators.logs import drop_invalid_clickouts, add_derived_categories
from slatewise.operators.profiles import explode_prices
from slatewise.operators.sessions import SessionLog, time_gaps
from slatewise.sources.folders import materialize

_ENCODING_SCOPE_KEYS = ["encoding", "scope"]


def _stack_categorical_values(categories: DataFrame, items: DataFrame) -> DataFrame:
    return categories.toDF("encoding", "value").union(
        items.select(F.lit("item"), F.col("item_id").cast("string"))
    )


def _stack_numeric_values(prices: DataFrame, gaps: DataFrame) -> DataFrame:
    def make_entry(encoding: str, value_col: str, scope: Column) -> Column:
        fields = {
            "encoding": F.lit(encoding),
            "scope": scope,
            "value": F.col(value_col).cast("bigint"),
        }
        return F.struct(*[field.alias(name) for name, field in fields.items()])

    price_entries = F.array(
        make_entry("price", "price", F.lit("")),
        make_entry("city_price", "price", F.col("city")),
    )
    gap_entries = F.array(make_entry("time_diff", "time_diff", F.lit("")))
    return (
        prices.select(F.inline(price_entries))
        .union(gaps.select(F.inline(gap_entries)))
        .dropna()
    )


def _count_and_join_known(observed: DataFrame, known: DataFrame) -> DataFrame:
    """Count each distinct value as ``n_uses`` and flag the known ones. Aggregating before the join avoids skew."""
    counts = observed.groupBy(*observed.columns).agg(F.count("*").alias("n_uses"))
    return counts.join(
        known.distinct().withColumn("outcome", F.lit("known")), observed.columns, "left"
    )


def compute_state_coverage(state: FeatureState, log: DataFrame) -> DataFrame:
    """Return the distinct value count, occurrence count and ``share`` of occurrences per ``encoding`` and ``outcome``.

    A category or impression item is "known" or "unseen". An unknown price or time gap is "below", "between" or
    "above" the fitted values; it is "unseen" only if there are none, as for a new city. Duplicate events count once.
    """
    sessions = SessionLog(
        drop_invalid_clickouts(log, as_text=False),
        "impressions",
        "prices",
        "city",
        "platform",
        "device",
    )
    enriched = add_derived_categories(sessions.map(time_gaps))
    events = materialize(
        enriched.select(
            *CATEGORIES, "action_type", "impressions", "prices", "time_diff"
        )
    )

    categories = events.unpivot([], list(CATEGORIES), "field", "value")
    observed_categorical = _stack_categorical_values(
        categories, events.select(F.explode(get_impression_ids()).alias("item_id"))
    )
    categorical_counts = _count_and_join_known(
        observed_categorical,
        _stack_categorical_values(
            state.dictionary.select("field", "value"), state.items
        ),
    )

    known_numeric = _stack_numeric_values(state.prices, state.gaps)
    value = F.col("value")
    bounds = known_numeric.groupBy(*_ENCODING_SCOPE_KEYS).agg(
        F.min(value).alias("low"), F.max(value).alias("high")
    )
    numeric_counts = join_lookup(
        _count_and_join_known(
            _stack_numeric_values(explode_prices(events, "city"), events), known_numeric
        ),
        bounds,
        _ENCODING_SCOPE_KEYS,
    )
    range_outcome = F.when(value < F.col("low"), "below").when(
        value < F.col("high"), "between"
    )
    numeric_counts = numeric_counts.withColumn(
        "outcome",
        F.coalesce("outcome", range_outcome.when(value > F.col("high"), "above")),
    )

    outcomes = union_by_name(
        df.select("encoding", "outcome", "n_uses")
        for df in (categorical_counts, numeric_counts)
    ).fillna("unseen")
    aggregates = F.count("*").alias("n_values"), F.sum("n_uses").alias("n_uses")
    totals = outcomes.groupBy("encoding", "outcome").agg(*aggregates)
    return totals.selectExpr(
        "*", "n_uses / sum(n_uses) OVER (PARTITION BY encoding) AS share"
    )
