"""Column expressions for parsing session log events: action type, item id, impressions and location."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slatewise.functions.lists import (
    parse_ids,
    is_id_list,
    is_price_list,
    parse_id,
    pieces,
)
from slatewise.schemas import IS_TEST, NO_ITEM

# Action types whose reference is an item id.
CLICKOUT = "clickout item"
IMAGE = "interaction item image"
DEALS = "interaction item deals"
RATING = "interaction item rating"
INTERACTIONS = (RATING, "interaction item info", IMAGE, DEALS, "search for item")
ITEM_ACTIONS = (CLICKOUT, *INTERACTIONS)

# Action types whose reference is the option the user selected.
OPTION_ACTIONS = ("change of sort order", "filter selection")


def is_action(*action_types: str) -> Column:
    return F.col("action_type").isin(*action_types)


def get_referenced_item_id(*action_types: str) -> Column:
    """Parse ``reference`` as an item id for the given action types; return null for all other rows."""
    return F.when(is_action(*action_types), parse_id(F.col("reference")))


def get_event_item_id() -> Column:
    """Return the id of the item an event refers to, or -1 if there is none."""
    return F.coalesce(get_referenced_item_id(*ITEM_ACTIONS), F.lit(NO_ITEM))


def get_action_name() -> Column:
    """Return the action type. Sort and filter actions append the selected option, as each is a distinct behavior."""
    return F.when(
        is_action(*OPTION_ACTIONS), F.concat_ws("", "action_type", "reference")
    ).otherwise(F.col("action_type"))


def has_valid_impressions() -> Column:
    """Check whether the row is a clickout with a valid impression list."""
    return is_action(CLICKOUT) & is_id_list("impressions")


def is_valid_clickout() -> Column:
    """Check whether the row is a clickout with a valid impression list and a valid price for each item."""
    return (
        has_valid_impressions()
        & is_price_list("prices")
        & (F.size(pieces("impressions")) == F.size(pieces("prices")))
    )


def get_impression_ids() -> Column:
    """Return the item ids shown in a clickout, or null if the row has no valid impression list."""
    return F.when(has_valid_impressions(), parse_ids("impressions"))


def is_reference_in_impressions() -> Column:
    """Check whether ``reference`` is in ``impressions`` by exact string match; null if either is null."""
    return F.array_contains(pieces("impressions"), F.col("reference"))


def extract_city_name() -> Column:
    """Return the part of ``city`` before the first comma."""
    return F.trim(F.substring_index("city", ",", 1))


def extract_country() -> Column:
    """Return the part of ``city`` after the last comma."""
    return F.trim(F.substring_index("city", ",", -1))


def source() -> Column:
    """Return the source log ("train" or "test") of a row in the unioned logs."""
    return F.when(F.col(IS_TEST), "test").otherwise("train").alias("source")
