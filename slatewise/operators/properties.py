"""Item features derived from metadata, and per-property click statistics from the event log.

An item's properties are the non-empty tokens of its pipe-delimited list. Matching is exact and on whole tokens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.events import has_valid_impressions
from slatewise.functions.lists import pieces
from slatewise.functions.numeric import to_indicator, coalesce_zero
from slatewise.operators.flags import Levels
from slatewise.operators.frames import explode_list, repartition_for_parallelism
from slatewise.operators.items import compute_item_counts
from slatewise.operators.logs import clicks

# Star tags map to a star class and rating tags to (level, score), both ordered best first. Amenity tags become flags.
STAR_TAGS = {"5 Star": 5, "4 Star": 4, "3 Star": 3, "2 Star": 2, "1 Star": 1}
RATING_TAGS = {
    "Excellent Rating": (4, 8.5),
    "Very Good Rating": (3, 8.0),
    "Good Rating": (2, 7.5),
    "Satisfactory Rating": (1, 7.0),
}
AMENITY_TAGS = {"beach": "Beach", "bed_and_breakfast": "Bed & Breakfast"}

PROPERTY_COUNTS = ("clicked_occurrences", "all_occurrences")


def add_tags(items: DataFrame) -> DataFrame:
    """Add ``tags``, an array of the item's properties including duplicates. Null properties give an empty array."""
    if "tags" in items.columns:
        return items
    return items.withColumn(
        "tags", F.array_remove(pieces(F.coalesce("properties", F.lit(""))), "")
    )


def has_tag(tag: str) -> Column:
    return F.array_contains("tags", tag)


def _first_matching_tag_value(values: dict[str, float]) -> Column:
    return F.coalesce(*[F.when(has_tag(tag), value) for tag, value in values.items()])


def _rating_level() -> Column:
    return _first_matching_tag_value(
        {tag: level for tag, (level, _) in RATING_TAGS.items()}
    )


def explode_item_properties(items: DataFrame) -> DataFrame:
    """Return one row per item and distinct ``property``."""
    return explode_list(
        add_tags(items).withColumn("tags", F.array_distinct("tags")), "tags", "property"
    )


def build_property_vocabulary(items: DataFrame) -> DataFrame:
    """Return each distinct ``property`` with its item count."""
    return (
        explode_item_properties(items)
        .groupBy("property")
        .agg(F.count("*").alias("n_items"))
    )


def get_property_levels(items: DataFrame) -> Levels:
    return Levels(explode_item_properties(items), "property")


def property_flags(items: DataFrame, vocabulary: Levels) -> DataFrame:
    """Add ``flags``, a multi-hot string with one character per vocabulary entry. Expand it with ``Levels.widen``."""
    return vocabulary.flags(
        add_tags(repartition_for_parallelism(items, "item_id")), F.col("tags"), "flags"
    )


def add_property_counts(items: DataFrame) -> DataFrame:
    """Add ``sum_of_properties`` (distinct count) and ``num_properties`` (count including duplicates)."""
    return add_tags(items).withColumns(
        {
            "sum_of_properties": F.size(F.array_distinct("tags")),
            "num_properties": F.size("tags"),
        }
    )


def add_item_quality(items: DataFrame) -> DataFrame:
    """Add ``star``, ``rating`` and the amenity flags. Items with a rating but no stars get classes 6 to 9."""
    return add_tags(items).withColumns(
        {
            "star": F.coalesce(
                _first_matching_tag_value(STAR_TAGS),
                _rating_level() + max(STAR_TAGS.values()),
            ),
            "rating": _first_matching_tag_value(
                {tag: score for tag, (_, score) in RATING_TAGS.items()}
            ),
            **{name: to_indicator(has_tag(tag)) for name, tag in AMENITY_TAGS.items()},
        }
    )


def add_ordinal_quality(items: DataFrame) -> DataFrame:
    """Add ``stars``, the sum of the item's star classes, and its highest ``rating_level``. Both default to 0."""
    stars = sum(to_indicator(has_tag(tag)) * value for tag, value in STAR_TAGS.items())
    return add_tags(items).withColumns(
        {"stars": stars, "rating_level": coalesce_zero(_rating_level())}
    )


def property_counts(log: DataFrame, items: DataFrame) -> DataFrame:
    """Count clicks and impressions per property, over clickouts with a click and a valid impression list.

    The log is pre-aggregated by item, so properties are exploded once per item rather than once per impression.
    """
    item_counts_df = compute_item_counts(clicks(log).filter(has_valid_impressions()))
    return (
        explode_item_properties(item_counts_df.join(items, "item_id"))
        .groupBy("property")
        .agg(
            F.sum("n_clicks").alias("clicked_occurrences"),
            F.sum("views").alias("all_occurrences"),
        )
    )


def compute_property_click_rates(counts_df: DataFrame, items: DataFrame) -> DataFrame:
    """Return every property in the metadata with its counts (0 if missing) and ``clicked_to_all_ratio``."""
    joined_df = (
        explode_item_properties(items)
        .select("property")
        .distinct()
        .join(counts_df, "property", "left")
    )
    return joined_df.fillna(0, list(PROPERTY_COUNTS)).withColumn(
        "clicked_to_all_ratio", F.try_divide(*PROPERTY_COUNTS)
    )


def property_click_rates(log: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the click-through rate (clicks per impression) of the items with each property."""
    return compute_property_click_rates(property_counts(log, items), items)


def get_top_properties(
    rates_df: DataFrame, metric_col: str, k: int, min_clicks: int | None = None
) -> DataFrame:
    """Return the top ``k`` properties by non-null ``metric_col``, with their 1-based rank as ``place``.

    If ``min_clicks`` is set, only properties with strictly more clicks are eligible.
    """
    eligible_df = rates_df.filter(F.col(metric_col).isNotNull())
    if min_clicks is not None:
        eligible_df = eligible_df.filter(F.col("clicked_occurrences") > min_clicks)
    top_k_df = eligible_df.orderBy(F.desc(metric_col), "property").limit(k)
    entry = F.struct(
        (-F.col(metric_col)).alias("_order"),
        "property",
        *rates_df.drop("property").columns
    )
    ranked_df = top_k_df.agg(F.sort_array(F.collect_list(entry)).alias("best")).select(
        F.posexplode("best")
    )
    return ranked_df.select((F.col("pos") + 1).alias("place"), "col.*").drop("_order")
