"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    dayofmonth,
    floor,
    lit,
    make_date,
    month,
    substring,
    to_date,
    year,
)


def year_month(timestamp: Column | str) -> Column:
    """Format the month as a ``yyyy-MM`` string."""
    return substring(to_date(timestamp).cast("string"), 1, 7)


def month_number(timestamp: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    date_col = to_date(timestamp)
    return year(date_col) * 12 + month(date_col) - 1


def month_label(month_index: Column) -> Column:
    """Format a :func:`month_number` as a ``yyyy-MM`` string."""
    return year_month(make_date(floor(month_index / 12), month_index % 12 + 1, lit(1)))


def date_key(date_col: Column | str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer key."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the calendar days from ``start`` to ``end``; 23:59 to 00:01 counts as one day."""
    return datediff(to_date(end), to_date(start))


def seconds_between(start: str, end: str) -> Column:
    """Return the whole wall-clock seconds from ``start`` to ``end``."""
    return (col(end) - col(start)).cast("long")
