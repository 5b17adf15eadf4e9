"""Calendar attributes and arithmetic on timezone-naive timestamps."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    dayofmonth,
    expr,
    get,
    lit,
    lpad,
    substring,
    trunc,
    weekday,
    year,
)

# Calendar weekday names, starting with Monday.
WEEKDAY_NAMES = (
    "Lunedì",
    "Martedì",
    "Mercoledì",
    "Giovedì",
    "Venerdì",
    "Sabato",
    "Domenica",
)


def request_day() -> Column:
    """Return the date part of ``requested_at``."""
    return col("requested_at").cast("date")


def date_literal(day: date) -> Column:
    """Return ``day`` as a date literal."""
    return lit(day.isoformat()).cast("date")


def is_before(day: date) -> Column:
    """Check whether ``requested_at`` is before ``day``, comparing timestamps to allow pushdown."""
    return col("requested_at") < date_literal(day).cast("timestamp_ntz")


def is_in_month(month: str) -> Column:
    """Check whether ``requested_at`` is in a ``yyyy-MM`` month, using a range to allow pushdown."""
    if not re.fullmatch("[0-9]{4}-(0[1-9]|1[0-2])", month):
        return lit(False)
    first_day = lit(f"{month}-01").cast("date")
    start, end = (
        day.cast("timestamp_ntz") for day in (first_day, add_months(first_day, 1))
    )
    return (col("requested_at") >= start) & (col("requested_at") < end)


def date_key(day: Column) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def month_label(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(day.cast("string"), 1, 7)


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_index(day: Column) -> Column:
    """Return a sequential index that increments with each calendar month."""
    return year(day) * 12 + F.month(day)


def weekday_name(day: Column, names: Sequence[str] = WEEKDAY_NAMES) -> Column:
    """Look up the weekday name in ``names``, which must start with Monday."""
    return get(lit(list(names)), weekday(day))


def weekend_flag(day: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (weekday(day) >= 5).cast("int")


def hour_label(hour: Column) -> Column:
    """Format an hour as a zero-padded string from ``00`` to ``23``."""
    return lpad(hour.cast("string"), 2, "0")


def add_minutes(start: Column, minutes: Column) -> Column:
    """Add wall-clock minutes to a timestamp, or to midnight if ``start`` is a date."""
    return start.cast("timestamp_ntz") + expr("INTERVAL 1 MINUTE") * minutes


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would apply the session time zone."""
    return add_minutes(timestamp.cast("date"), F.hour(timestamp) * 60)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the whole wall-clock minutes from ``start`` to ``end``, ignoring DST transitions."""
    return (end - start).cast("interval minute").cast("bigint")


def descending_time_key(timestamp: Column) -> Column:
    """Return a key that orders timestamps from latest to earliest when sorted ascending."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - timestamp
