"""Per-customer request histories, ordered by time with request id as the tiebreaker.

Requests can be heavily skewed towards one customer, so nothing here sorts a customer's entire
history in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from starmart.functions.dates import descending_time_key, minutes_between
from starmart.functions.measures import (
    is_served,
    request_count,
    revenue,
    served_amount,
    zero_if_null,
)
from starmart.operators.ordering import (
    running_max,
    running_count,
    running_min,
    total,
    with_running_aggregates,
)
from starmart.schema import REVENUE_TYPE


def customer_totals(requests: DataFrame) -> DataFrame:
    """Return each active customer's request count, revenue, and first and last request times."""
    return requests.groupBy("customer_id").agg(
        request_count(),
        (count("*") > 1).alias("is_returning"),
        revenue(),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def inter_request_gaps(requests: DataFrame) -> DataFrame:
    """Number each customer's requests, adding time since the previous one and running revenue."""
    order_cols = ["requested_at", "request_id"]
    history = with_running_aggregates(
        requests.select("customer_id", *order_cols, served_amount().alias("earned")),
        ["customer_id"],
        order_cols,
        earlier=running_count(),
        earned_before=total(col("earned")),
        previous=running_max(struct(*order_cols)),
    )
    return history.select(
        "request_id",
        "customer_id",
        (col("earlier") + 1).alias("request_no"),
        col("previous.request_id").alias("previous_request_id"),
        minutes_between(col("previous.requested_at"), col("requested_at")).alias(
            "gap_minutes"
        ),
        (col("earned_before") + zero_if_null("earned"))
        .cast(REVENUE_TYPE)
        .alias("running_revenue"),
    )


def rebookings(requests: DataFrame) -> DataFrame:
    """Match each cancelled request to the customer's next served request, or nulls if none exists.

    This is an as-of join implemented as a single scan in reverse chronological order. Cancelled
    requests sort first on timestamp ties, so they only match strictly later requests.
    """
    booking = struct("requested_at", "request_id", "operator_id")
    with_next_served = with_running_aggregates(
        requests.select(
            "request_id", "customer_id", "operator_id", "requested_at", "status"
        ),
        ["customer_id"],
        [descending_time_key(col("requested_at")), is_served(), "request_id"],
        next=running_min(when(is_served(), booking)),
    )
    return with_next_served.filter(~is_served()).select(
        "request_id",
        "customer_id",
        col("next.request_id").alias("next_request_id"),
        minutes_between(col("requested_at"), col("next.requested_at")).alias(
            "wait_minutes"
        ),
        (col("next.operator_id") == col("operator_id")).alias("same_operator"),
    )
