"""Calendar expressions for timestamps without a time zone (``timestamp_ntz``).

``date_format`` and ``date_trunc`` are avoided on purpose: they convert through the session time
zone, which shifts timestamps that fall in a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    datediff,
    dayofmonth,
    dayofweek,
    floor,
    hour,
    minute,
    month,
    pmod,
    second,
    substring_index,
    year,
)


def calendar_parts(time_col: str = "transaction_time") -> dict[str, Column]:
    """Return the seven ``txn_*`` fields of a timestamp, keyed by column name. Weekdays start at Sunday = 0."""
    return {
        "txn_year": year(time_col),
        "txn_month": month(time_col),
        "txn_day_of_month": dayofmonth(time_col),
        "txn_day_of_week": dayofweek(time_col) - 1,
        "txn_hour": hour(time_col),
        "txn_minute": minute(time_col),
        "txn_second": second(time_col),
    }


def month_index(time_col: Column | str = "transaction_time") -> Column:
    """Return months since January of year 0, a grouping key that sorts chronologically and supports subtraction."""
    return year(time_col) * 12 + month(time_col) - 1


def year_and_month(index: Column) -> tuple[Column, Column]:
    """Split a month index into year and month (1 to 12)."""
    return floor(index / 12).cast("int"), pmod(index, 12) + 1


def year_month(index: Column | None = None) -> Column:
    """Format a month index as a label such as ``2023_5``. Defaults to the ``month_index`` column."""
    parts = year_and_month(col("month_index") if index is None else index)
    return concat_ws("_", *parts).alias("year_month")


def format_timestamp(time_col: str = "transaction_time") -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(col(time_col).cast("string"), ".", 1)


def count_calendar_boundaries(start: Column, end: Column) -> dict[str, Column]:
    """Count the month, day, hour and minute boundaries crossed between two timestamps, keyed by unit.

    From 31 January 23:59:59 to the next second, every count is 1. Boundaries crossed backwards count as negative.
    """
    days = datediff(end.cast("date"), start.cast("date")).cast("long")
    hours = days * 24 + hour(end) - hour(start)
    return {
        "months": (month_index(end) - month_index(start)).cast("long"),
        "days": days,
        "hours": hours,
        "minutes": hours * 60 + minute(end) - minute(start),
    }
