"""Parsing and formatting of exported dates, timestamps, amounts and durations.

Each parser takes trimmed text and returns null for invalid input. Spark's casts are far more
lenient (``2026-1-5``, ``10:00:30+01``), so the format is validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from starmart.schema import AMOUNT_TYPE

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = _DATE + r" [0-9]{2}:[0-9]{2}"
_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_NUMBER = _DECIMAL + r"(?:[eE][+-]?[0-9]+)?"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def read_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` as a valid calendar date in year 1 or later."""
    return when(_full_match(text, _DATE), text.try_cast("date"))


def read_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm`` as a timezone-naive timestamp, accepting times in a DST gap."""
    return when(_full_match(text, _TIME), text.try_cast("timestamp_ntz"))


def read_amount(text: Column) -> Column:
    """Parse a number with a decimal point or comma to two places, rounding half away from zero."""
    normalized = replace(text, lit(","), lit("."))
    amount = normalized.try_cast(AMOUNT_TYPE)
    # The decimal cast hangs or throws on extreme exponents, so check the magnitude first.
    magnitude = F.abs(normalized.try_cast("double"))
    guarded_amount = when(magnitude < 1e-3, lit(0).cast(AMOUNT_TYPE)).when(
        magnitude < 1e17, amount
    )
    return when(_full_match(normalized, _DECIMAL), amount).when(
        _full_match(normalized, _NUMBER), guarded_amount
    )


def read_whole_number(text: Column) -> Column:
    """Parse a 32-bit integer, accepting ``45``, ``45.0`` and ``4.5e1`` but not ``47.5``."""
    double_value = text.try_cast("double")
    int_value = double_value.try_cast("int")
    # An int has at most ten significant digits. Within that limit a double cannot round away a
    # fractional part, unless the number is so small that it underflows to zero.
    significant_digits = length(
        btrim(regexp_replace(text, "[eE].*|[^0-9]", ""), lit("0"))
    )
    is_integer = (double_value == int_value) & (
        significant_digits <= when(int_value == 0, 0).otherwise(10)
    )
    return when(_full_match(text, _INTEGER), text.try_cast("int")).when(
        _full_match(text, _NUMBER) & is_integer, int_value
    )


PARSERS = {
    "date": read_date,
    "timestamp_ntz": read_time,
    AMOUNT_TYPE: read_amount,
    "int": read_whole_number,
}


def format_value(value: Column, data_type: str) -> Column:
    """Format a value of Spark SQL type ``data_type`` as text that the matching parser accepts."""
    text = value.cast("string")
    # date_format would apply the session time zone and shift timestamps in a DST gap.
    return substring_index(text, ":", 2) if data_type == "timestamp_ntz" else text
