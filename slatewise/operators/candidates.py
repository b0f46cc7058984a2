"""Impression lists and their candidates.

A *list* is one clickout with its impressions stored as arrays. A *candidate* is one position in a list. List-level
features are computed on the arrays before they are exploded, so they require no shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewise.functions.events import is_valid_clickout, has_valid_impressions
from slatewise.functions.lists import (
    parse_ids,
    parse_prices,
    first_index,
    list_sum,
    parse_id,
)
from slatewise.functions.numeric import to_indicator
from slatewise.operators.frames import (
    is_broadcastable,
    join_lookup,
    repartition_by_size,
)
from slatewise.operators.list_lookup import with_item_arrays
from slatewise.operators.logs import deduplicate_events
from slatewise.schemas import event_key, session_key
from slatewise.sources.folders import materialize

CLICKED_ITEM_CONTEXT = ("target_index", "target_price", "target_price_rank")

# Surrogate key for a list, used when shuffling candidates because the event key would dominate the row size.
LIST_NO = "_list_no"
# Approximate size of one list's candidates, excluding the event key, measured in log rows.
_ROWS_PER_LIST = 10


def get_impression_lists(log: DataFrame) -> DataFrame:
    """Return deduplicated clickouts with valid impressions, adding ``item_list`` and a nullable ``clicked_item``."""
    return deduplicate_events(log.filter(has_valid_impressions())).withColumns(
        {
            "item_list": parse_ids("impressions"),
            "clicked_item": parse_id(F.col("reference")),
        }
    )


def get_priced_lists(log: DataFrame) -> DataFrame:
    """Like ``get_impression_lists``, but require a valid price for every item and add ``price_list``."""
    return add_list_arrays(deduplicate_events(log.filter(is_valid_clickout())))


def add_list_arrays(valid_clickouts: DataFrame) -> DataFrame:
    """Add ``item_list``, ``price_list`` and ``clicked_item`` to clickouts that have already been validated."""
    return valid_clickouts.withColumns(
        {
            "item_list": parse_ids("impressions"),
            "price_list": parse_prices("prices"),
            "clicked_item": parse_id(F.col("reference")),
        }
    )


def mean_price() -> Column:
    return list_sum("price_list") / F.size("price_list")


def explode_candidates(lists: DataFrame) -> DataFrame:
    """Explode lists into one row per position.

    Adds ``impression_index`` (0-based), ``list_position`` (1-based), ``item_id`` and, for priced lists, ``price``.
    """
    has_prices = "price_list" in lists.columns
    list_cols = {"number_of_impressions": F.size("item_list")}
    position_cols = {"list_position": F.col("impression_index") + 1}
    if has_prices:
        list_cols |= {
            "mean_price": mean_price(),
            "sorted_prices": F.sort_array("price_list"),
        }
        position_cols["price"] = F.get("price_list", "impression_index")
    # Lists are never empty. posexplode_outer stops Spark from parsing each list again for an emptiness check.
    positions = F.posexplode_outer("item_list").alias("impression_index", "item_id")
    return (
        lists.drop("item_id")
        .withColumns(list_cols)
        .select("*", positions)
        .withColumns(position_cols)
    )


def materialize_numbered_lists(lists: DataFrame) -> DataFrame:
    """Assign each list a unique ``LIST_NO`` and materialize the result."""
    return materialize(lists.withColumn(LIST_NO, F.monotonically_increasing_id()))


def aggregate_by_list(
    lists: DataFrame, cands: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate candidates by ``LIST_NO``. ``lists`` must come from ``materialize_numbered_lists``.

    A join spreads a list's candidates across all partitions, so map-side aggregation would only widen the rows.
    """
    return (
        repartition_by_size(cands, _ROWS_PER_LIST * lists.count(), LIST_NO)
        .groupBy(LIST_NO)
        .agg(*aggregates)
    )


def label_candidates(cands: DataFrame, label_col: str = "label") -> DataFrame:
    """Add a binary label: 1 for the clicked item, otherwise 0."""
    return cands.withColumn(
        label_col, to_indicator(F.col("item_id") == F.col("clicked_item"))
    )


def price_rank(cands: DataFrame) -> DataFrame:
    """Add ``price_rank``, the number of strictly lower prices in the list."""
    return cands.withColumn(
        "price_rank", F.array_position("sorted_prices", F.col("price")).cast("int") - 1
    )


def add_price_deviation(cands: DataFrame) -> DataFrame:
    """Add the signed (``difference_mean_price``) and absolute deviation from the list's mean price."""
    difference = F.col("price") - F.col("mean_price")
    return cands.withColumns(
        {
            "difference_mean_price": difference,
            "mean_price_difference": F.abs(difference),
        }
    )


def materialize_pruned_lists(lists: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize priced lists, keeping only the event key, city, arrays, clicked item and ``extra_cols``."""
    return materialize(
        lists.select(
            *event_key(lists),
            "city",
            "item_list",
            "price_list",
            "clicked_item",
            *extra_cols
        )
    )


def explode_with_item_features(lists: DataFrame, items: DataFrame) -> DataFrame:
    """Explode materialized lists into candidates and add the columns of a materialized table keyed by ``item_id``.

    Returns the same rows as ``attach_item_features``, but only shuffles whole lists, regardless of the table's size.
    """
    if is_broadcastable(items):
        return explode_candidates(lists).join(F.broadcast(items), "item_id", "left")
    feature_cols = {
        name: F.get(name, "impression_index") for name in items.drop("item_id").columns
    }
    return explode_candidates(with_item_arrays(lists, items)).withColumns(feature_cols)


def get_training_lists(log: DataFrame) -> DataFrame:
    """Return the priced lists whose clicked item is known."""
    return get_priced_lists(log.filter(parse_id(F.col("reference")).isNotNull()))


def add_label_and_price_features(cands: DataFrame) -> DataFrame:
    """Add the label and the price features."""
    return add_price_deviation(price_rank(label_candidates(cands)))


def build_training_candidates(
    log: DataFrame, items: DataFrame | None = None, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build labelled candidates with price features from valid clickouts whose clicked item is known.

    If a materialized ``items`` table is given, the lists are pruned by ``materialize_pruned_lists``, retaining
    ``extra_cols``, and item features are added by ``explode_with_item_features``.
    """
    lists = get_training_lists(log)
    return add_label_and_price_features(
        explode_candidates(lists)
        if items is None
        else explode_with_item_features(
            materialize_pruned_lists(lists, *extra_cols), items
        )
    )


def clicked_position(lists: DataFrame) -> DataFrame:
    """Keep the lists that contain their clicked item and add its first 1-based position as ``clicked_position``."""
    position = F.array_position("item_list", F.col("clicked_item")).cast("int")
    return lists.withColumn("clicked_position", position).filter(
        F.col("clicked_position") > 0
    )


def add_clicked_item_context(lists: DataFrame) -> DataFrame:
    """Add the clicked item's index, price and price rank. These leak the label and must not be model inputs."""
    index = first_index("item_list", F.col("clicked_item"))
    return (
        lists.withColumn("target_index", index)
        .withColumn("target_price", F.get("price_list", "target_index"))
        .withColumn(
            "target_price_rank",
            first_index(F.sort_array("price_list"), F.col("target_price")),
        )
    )


def add_list_statistics(
    cands: DataFrame, statistics: Mapping[str, Column]
) -> DataFrame:
    """Add window aggregates over each candidate's list. Each window partition has at most 25 rows."""
    list_window = Window.partitionBy(*event_key(cands))
    return cands.withColumns(
        {name: statistic.over(list_window) for name, statistic in statistics.items()}
    )


def attach_item_features(cands: DataFrame, items: DataFrame) -> DataFrame:
    """Left join a table with one row per ``item_id``; unmatched items get nulls."""
    return join_lookup(cands, items, "item_id")


def attach_event_features(cands: DataFrame, events: DataFrame) -> DataFrame:
    """Left join a table with one row per event to lists or candidates on the event key."""
    return cands.join(events, event_key(cands), "left")


def add_session_max_clicks(cands: DataFrame) -> DataFrame:
    """Add ``max_clicks_in_impression``, the highest ``n_clicks`` among all candidates of the session."""
    join_keys = session_key(cands)
    return join_lookup(
        cands,
        cands.groupBy(*join_keys).agg(
            F.max("n_clicks").alias("max_clicks_in_impression")
        ),
        join_keys,
    )
