"""Parse exported strings into typed values.

Malformed input returns null and never raises, regardless of the session's ANSI setting. Values are
validated by regex first because Spark's casts also accept literals such as ``Infinity`` and partial
dates such as ``2024``, which are data errors in an export.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import trim, upper, when

MONEY_TYPE = "decimal(18,2)"

_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})? *+\z"
_TIMESTAMP_PATTERN = (
    r"^ *+(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)? *+\z"
)


def as_written(text: Column) -> Column:
    """Return the column unchanged, for ids and free text where case and spaces are significant."""
    return text


def trimmed(text: Column) -> Column:
    """Trim leading and trailing spaces. Tabs are preserved and empty strings stay non-null."""
    return trim(text)


def upper_cased(text: Column) -> Column:
    """Trim and uppercase the text, preserving accents."""
    return upper(trim(text))


def number(text: Column) -> Column:
    """Parse a finite double."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def integer(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fraction: ``40.0`` is 40 and ``2.7`` is 2."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double").try_cast("int"))


def money(text: Column) -> Column:
    """Parse a decimal amount to two places, rounding half away from zero."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(MONEY_TYPE))


def wall_clock(text: Column) -> Column:
    """Parse a ``timestamp_ntz``, which DST cannot shift. Date-only values become midnight."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


FALLIBLE_PARSERS = (number, integer, money, wall_clock)
