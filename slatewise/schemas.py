"""Input schemas, and the key columns and sort orders shared across the library."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Deduplication key: log rows that match on these columns are duplicates of the same event.
EVENT_KEY = ("user_id", "session_id", "timestamp", "step")
CANDIDATE_KEY = (*EVENT_KEY, "impression_index")

# Sort order of events within a session, within a user's history, and across a whole log.
SESSION_ORDER = ("timestamp", "step", "user_id")
USER_ORDER = ("timestamp", "session_id", "step")
LOG_ORDER = ("timestamp", "session_id", "step", "user_id")

# Flags test rows in the union of the training and test logs. False sorts first, so training rows come first.
IS_TEST = "is_test"

# Maximum length of an impression list, and the sentinel ID for "no item".
LIST_WIDTH = 25
NO_ITEM = -1

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_KEY_COLUMNS = {"user_id": _TEXT, "session_id": _TEXT, "timestamp": _LONG, "step": _INT}

SESSION_LOG_SCHEMA = _build_schema(
    **_KEY_COLUMNS,
    action_type=_TEXT,
    reference=_TEXT,
    platform=_TEXT,
    city=_TEXT,
    device=_TEXT,
    current_filters=_TEXT,
    impressions=_TEXT,
    prices=_TEXT,
)
LOG_LINES_SCHEMA = _build_schema(file_name=_TEXT, line_no=_LONG, line_text=_TEXT)
ITEM_METADATA_SCHEMA = _build_schema(item_id=_LONG, properties=_TEXT)
PLATFORM_ZONES_SCHEMA = _build_schema(
    platform=_TEXT, country=_TEXT, utc_offset_hours=_DOUBLE
)

SUBMISSION_SCHEMA = _build_schema(**_KEY_COLUMNS, item_recommendations=_TEXT)
SUBMISSION_FILES_SCHEMA = _build_schema(
    file_name=_TEXT, **_KEY_COLUMNS, item_recommendations=_TEXT
)
GROUND_TRUTH_SCHEMA = _build_schema(
    **_KEY_COLUMNS, reference=_TEXT, impressions=_TEXT, prices=_TEXT
)
MODEL_SCORES_SCHEMA = _build_schema(**_KEY_COLUMNS, item_id=_LONG, score=_DOUBLE)

MOVIE_RATINGS_SCHEMA = _build_schema(user_id=_LONG, movie_id=_LONG, rating=_DOUBLE)
MOVIE_GENRES = _build_schema(movie_id=_LONG, genre=_TEXT)
MOVIE_ACTORS = _build_schema(movie_id=_LONG, actor_id=_TEXT, ranking=_INT)

AD_CLICK_LOG = _build_schema(
    sale=_INT,
    sales_amount_in_euro=_DOUBLE,
    time_delay_for_conversion=_LONG,
    click_timestamp=_LONG,
    nb_clicks_1week=_LONG,
    product_price=_DOUBLE,
    product_age_group=_TEXT,
    device_type=_TEXT,
    audience_id=_TEXT,
    product_gender=_TEXT,
    product_brand=_TEXT,
    **{f"product_category_{level}": _TEXT for level in range(1, 8)},
    product_country=_TEXT,
    product_id=_TEXT,
    product_title=_TEXT,
    partner_id=_TEXT,
    user_id=_TEXT,
)


def log_key(df: DataFrame) -> list[str]:
    """Return the key column that distinguishes unioned logs, or an empty list for a single log."""
    return [IS_TEST] if IS_TEST in df.columns else []


def session_key(df: DataFrame) -> list[str]:
    """Return the columns that identify a session in ``df``."""
    return [*log_key(df), "session_id"]


def event_key(df: DataFrame) -> list[str]:
    """Return the columns that identify an event in ``df``, ordered so windows over a session can reuse the sort."""
    return [*session_key(df), *SESSION_ORDER]
