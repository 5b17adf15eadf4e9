"""Column expressions for building business metrics.

Cancelled requests count toward request totals and returning-customer status, but have no revenue
or service duration. Late requests count as served.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from starmart.schema import CANCELLED, REVENUE_TYPE


def is_served() -> Column:
    """Check whether a request was served, either on time or late."""
    return col("status") != CANCELLED


def served_amount() -> Column:
    """Return the request amount, or null if the request was cancelled."""
    return when(is_served(), col("amount"))


def served_duration() -> Column:
    """Return the request duration, or null if the request was cancelled."""
    return when(is_served(), col("duration_min"))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def sum_amounts(amount: Column | str) -> Column:
    """Sum amounts exactly, returning 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(REVENUE_TYPE)


def request_count() -> Column:
    """Count all requests, including cancelled ones, as ``requests``."""
    return count("*").alias("requests")


def revenue() -> Column:
    """Sum the amounts of served requests as ``revenue``, returning 0 if there are none."""
    return sum_amounts(served_amount()).alias("revenue")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide integers to two decimal places, returning null for a zero denominator.

    Rounds half away from zero. Decimal division represents ties exactly, unlike double division.
    """
    quotient = try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return quotient.cast("decimal(18,2)")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to two places, or null if ``total`` is 0."""
    return safe_divide(part * 100, total)
