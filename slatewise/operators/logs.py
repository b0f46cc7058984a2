"""Filtering, unioning and cleaning of session logs, and row-level features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions import events, utc
from slatewise.functions.lists import (
    parse_ids,
    parse_prices,
    is_id_list,
    is_price_list,
    parse_id,
    pieces,
)
from slatewise.functions.numeric import to_indicator, int_divide
from slatewise.operators.ordering import add_row_index_with_duplicates
from slatewise.schemas import IS_TEST, LOG_ORDER, NO_ITEM, event_key

# Search filters encoded as flags, and those that encode the length of stay (longest first).
FILTER_FLAGS = {
    "breakfast_included": "Breakfast Included",
    "sort_by_price": "Sort by Price",
    "sort_by_popularity": "Sort By Popularity",
}
NIGHT_FILTERS = {"3 Nights": 2, "2 Nights": 1}

CROSSED_CATEGORIES = (("country", "platform"), ("device", "platform"))


def union_with_test_flag(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union both logs with an ``is_test`` flag, which downstream operators use to keep their sessions separate."""
    return train_df.withColumn(IS_TEST, F.lit(False)).unionByName(
        test_df.withColumn(IS_TEST, F.lit(True))
    )


def union_and_chunk_logs(
    train_df: DataFrame, test_df: DataFrame, n_chunks: int = 10
) -> DataFrame:
    """Union both logs, add a sequential ``id`` in time order (training rows first), and assign evenly sized chunks."""
    indexed_df, n_rows = add_row_index_with_duplicates(
        union_with_test_flag(train_df, test_df), [IS_TEST, *LOG_ORDER], "id"
    )
    return indexed_df.withColumn(
        "chunk", int_divide(F.col("id") * n_chunks, max(n_rows, 1)).cast("int")
    )


def deduplicate_events(log: DataFrame) -> DataFrame:
    """Keep one row per event key. Rows with the same key are exact duplicates, so it does not matter which is kept."""
    return log.dropDuplicates(event_key(log))


def filter_clickouts(log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return all clickout rows, including masked ones."""
    return log.filter(events.is_action(events.CLICKOUT)).select(
        *(columns or log.columns)
    )


def clicks(log: DataFrame) -> DataFrame:
    """Return the clickouts whose clicked item is known, with that item as ``item_id``."""
    return (
        filter_clickouts(log)
        .withColumn("item_id", parse_id(F.col("reference")))
        .filter(F.col("item_id").isNotNull())
    )


def get_prediction_targets(log: DataFrame) -> DataFrame:
    """Return the masked clickouts, whose clicked item is to be predicted."""
    return filter_clickouts(log).filter(F.col("reference").isNull())


def get_max_timestamp(log: DataFrame) -> int:
    """Return the latest timestamp in the log, or 0 if the log is empty."""
    return log.agg(F.max("timestamp")).first()[0] or 0


def is_within_days(end_ts: int, days: float) -> Column:
    """Return whether a row is less than ``days`` old at ``end_ts``. The cutoff is a literal, so scans can skip files."""
    return F.col("timestamp") > end_ts - int(days * utc.SECONDS_PER_DAY)


def filter_recent_events(log: DataFrame, days: float = 7) -> DataFrame:
    """Return the rows from the last ``days`` days, relative to the log's latest event of any type."""
    return log.filter(is_within_days(get_max_timestamp(log), days))


def drop_invalid_clickouts(log: DataFrame, as_text: bool = True) -> DataFrame:
    """Drop clickouts whose clicked item is not in their impressions. Masked clickouts and other actions are kept.

    If ``as_text`` is false, ids are also compared as integers, so a click on ``007`` matches ``7`` in a valid list.
    """
    in_impressions = F.coalesce(events.is_reference_in_impressions(), F.lit(True))
    if not as_text:
        in_impressions |= F.array_contains(
            events.get_impression_ids(), parse_id(F.col("reference"))
        )
    return log.filter(~events.is_action(events.CLICKOUT) | in_impressions)


def normalize_actions(log: DataFrame) -> DataFrame:
    """Add ``action`` and ``item_id``, which is -1 for non-item actions and null for an unknown item."""
    item_id = F.when(
        events.is_action(*events.ITEM_ACTIONS), parse_id(F.col("reference"))
    ).otherwise(NO_ITEM)
    return log.withColumns({"action": events.get_action_name(), "item_id": item_id})


def parse_lists(log: DataFrame) -> DataFrame:
    """Add the ``item_list`` and ``price_list`` arrays; each is empty if its source string is not a valid list."""
    return log.withColumns(
        {
            "item_list": F.when(
                is_id_list("impressions"), parse_ids("impressions")
            ).otherwise(F.array()),
            "price_list": F.when(
                is_price_list("prices"), parse_prices("prices")
            ).otherwise(F.array()),
        }
    )


def split_location(log: DataFrame) -> DataFrame:
    """Add the ``town`` and ``country`` of the search location."""
    return log.withColumns(
        {"town": events.extract_city_name(), "country": events.extract_country()}
    )


def add_category_crosses(
    df: DataFrame, pairs: Sequence[tuple[str, str]] = CROSSED_CATEGORIES
) -> DataFrame:
    """Add a ``<first>_<second>`` feature cross for each column pair, concatenating the values without a separator."""
    return df.withColumns(
        {f"{first}_{second}": F.concat(first, second) for first, second in pairs}
    )


def add_derived_categories(log: DataFrame) -> DataFrame:
    """Add all derived categorical columns: action, town, country, and country and device crossed with platform."""
    return add_category_crosses(
        split_location(log.withColumn("action", events.get_action_name()))
    )


def add_time_parts(log: DataFrame) -> DataFrame:
    """Add the UTC month, day and hour, and the four-hour bucket of the day."""
    date, hour = utc.utc_date(), utc.utc_hour()
    return log.withColumns(
        {
            "utc_month": F.month(date),
            "utc_day": F.dayofmonth(date),
            "utc_hour": hour,
            "hour_bucket": int_divide(hour, 4).cast("int"),
        }
    )


def add_log1p(df: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_log``, the ``log1p`` of the column; null for negative values."""
    return df.withColumn(f"{column}_log", F.when(F.col(column) >= 0, F.log1p(column)))


def add_platform_utc_offset(log: DataFrame, timezones_df: DataFrame) -> DataFrame:
    """Add the platform's ``utc_offset_hours``; null for platforms missing from ``timezones_df``."""
    return log.join(
        timezones_df.select("platform", "utc_offset_hours"), "platform", "left"
    )


def extract_filter_features(log: DataFrame) -> DataFrame:
    """Return the rows with active search filters, adding the filter count, the filter flags and the length of stay."""
    filters = pieces("current_filters")
    nights = F.coalesce(
        *[
            F.when(F.array_contains(filters, name), code)
            for name, code in NIGHT_FILTERS.items()
        ]
    )
    return log.filter(F.col("current_filters") != "").withColumns(
        {
            "num_filters": F.size(filters),
            **{
                column: to_indicator(F.array_contains(filters, name))
                for column, name in FILTER_FLAGS.items()
            },
            "nights": nights,
        }
    )
