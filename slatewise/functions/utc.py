"""UTC date parts of Unix timestamps in seconds. Integer arithmetic keeps them independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slatewise.functions.numeric import int_divide

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def utc_date(timestamp_col: str = "timestamp") -> Column:
    midnight = F.col(timestamp_col) - F.pmod(timestamp_col, F.lit(SECONDS_PER_DAY))
    return F.date_from_unix_date(int_divide(midnight, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp_col: str = "timestamp") -> Column:
    return int_divide(
        F.pmod(timestamp_col, F.lit(SECONDS_PER_DAY)), SECONDS_PER_HOUR
    ).cast("int")
