"""Strict type conversion for raw strings. Leading and trailing spaces are ignored; invalid values become null.

Spark's built-in casts accept more than the feed allows (exponents, tabs, partial dates), so each value is
validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import AMOUNT_TYPE, FEED_TYPES

INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *\z"
SLASH_DATE_PATTERN = r"^ *[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} *\z"


def _matches(text: Column | str, pattern: str) -> Column:
    return F.rlike(text, F.lit(pattern))


def to_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer as ``data_type``, returning null on overflow."""
    return F.when(_matches(text, INTEGER_PATTERN), F.trim(text).try_cast(data_type))


def to_decimal(text: Column | str, data_type: str = AMOUNT_TYPE) -> Column:
    """Parse a plain decimal such as ``-12.5`` or ``.2``, rounding half away from zero. Return null on overflow."""
    return F.when(_matches(text, DECIMAL_PATTERN), F.trim(text).try_cast(data_type))


def to_date(text: Column | str, day_first: bool = False) -> Column:
    """Parse a date as ``M/d/yyyy``, or ``d/M/yyyy`` if ``day_first``. Return null for invalid dates."""
    trimmed = F.trim(text)
    first, second = (
        F.substring_index(F.substring_index(trimmed, "/", 2), "/", side)
        for side in (1, -1)
    )
    month, day = (second, first) if day_first else (first, second)
    iso_text = F.concat_ws("-", F.substring_index(trimmed, "/", -1), month, day)
    return F.when(_matches(text, SLASH_DATE_PATTERN), iso_text.try_cast("date"))


def to_feed_type(column_name: str, day_first: bool = False) -> Column:
    """Convert a raw date or numeric column to its Silver data type."""
    data_type = FEED_TYPES[column_name]
    if data_type == "date":
        return to_date(column_name, day_first)
    return (
        to_decimal(column_name, data_type)
        if data_type.startswith("decimal")
        else to_integer(column_name, data_type)
    )


def is_negative_decimal(text: Column | str) -> Column:
    """Return true for a negative plain decimal, even if it underflows or overflows the amount type."""
    return F.coalesce(
        _matches(text, r"^ *-[0.]*[1-9]") & _matches(text, DECIMAL_PATTERN),
        F.lit(False),
    )


def is_zero_integer(text: Column | str) -> Column:
    """Return true if the string is an optionally signed integer equal to zero."""
    return to_integer(text).eqNullSafe(0)
