"""Parse integers and pipe-delimited lists from strings. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slatewise.schemas import LIST_WIDTH

# Limit the number of ASCII digits so that ids always fit in a bigint and prices in an int.
_ID_PATTERN = "[0-9]{1,18}"
_PRICE_PATTERN = "[0-9]{1,9}"
_PIPE_PATTERN = r"\|"


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, the end anchor does not allow a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def _is_pipe_delimited_list(text: Column | str, element_pattern: str) -> Column:
    return is_full_match(
        text,
        f"{element_pattern}+(?:{_PIPE_PATTERN}{element_pattern}+){{0,{LIST_WIDTH - 1}}}+",
    )


def parse_id(text: Column) -> Column:
    """Parse a string as an item id, returning null unless it consists only of digits."""
    return F.when(is_full_match(text, _ID_PATTERN), text.try_cast("bigint"))


def pieces(text: Column | str) -> Column:
    """Split a string on pipes, keeping empty elements."""
    return F.split(text, _PIPE_PATTERN)


def is_id_list(text: Column | str) -> Column:
    """Check whether the string is a list of 1 to 25 ids delimited by single pipes."""
    return _is_pipe_delimited_list(text, _ID_PATTERN)


def is_price_list(text: Column | str) -> Column:
    """Check whether the string is a list of 1 to 25 prices delimited by single pipes."""
    return _is_pipe_delimited_list(text, _PRICE_PATTERN)


def parse_ids(text: Column | str) -> Column:
    """Parse a string that satisfies ``is_id_list`` into an array of ids."""
    return pieces(text).try_cast("array<bigint>")


def parse_prices(text: Column | str) -> Column:
    """Parse a string that satisfies ``is_price_list`` into an array of prices."""
    return pieces(text).try_cast("array<int>")


def first_index(values: Column | str, value: Column) -> Column:
    """Return the zero-based index of the first occurrence of ``value``, or null if it is absent."""
    return F.nullif(F.array_position(values, value).cast("int") - 1, F.lit(-1))


def list_sum(values: Column | str) -> Column:
    """Return the exact sum of an integer array."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def pad_right(values: Column | str, width: int, fill_value: int) -> Column:
    """Right-pad an array to ``width`` elements with ``fill_value``."""
    return F.concat(values, F.array_repeat(F.lit(fill_value), width - F.size(values)))


def format_submission_ids(ids: Column | str) -> Column:
    """Format an array of ids as the space-delimited string used in submissions."""
    return F.array_join(
        (F.col(ids) if isinstance(ids, str) else ids).cast("array<string>"), " "
    )


def parse_recommended_ids(text: Column | str) -> Column:
    """Parse a submission's id list. Extra spaces are ignored; invalid ids become null so that ranks are preserved."""
    return F.transform(F.array_remove(F.split(text, " "), ""), parse_id)
