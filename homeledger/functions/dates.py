"""Date expressions that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.date_sub(date_col, F.weekday(date_col))


def days_between(start_date: Column | str, end_date: Column | str) -> Column:
    return F.datediff(end_date, start_date).cast("long")
