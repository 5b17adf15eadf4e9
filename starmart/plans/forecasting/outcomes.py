"""Predict request outcomes with models trained on requests before a cutoff date.

Predictions use only features available at request time: the parties involved and the timestamp.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    hour,
    isnotnull,
    lit,
    percentile,
    weekday,
    when,
)

from starmart.functions.dates import is_before, request_day
from starmart.functions.measures import clamp, is_served, served_duration
from starmart.plans.forecasting.credibility import CredibilityModel
from starmart.schema import LATE
from starmart.sources.scratch import materialize
from starmart.sources.tables import Tables

# Predicted probabilities are clamped to [1 - MAX_PROBABILITY, MAX_PROBABILITY].
MAX_PROBABILITY = 0.999
# Fraction of durations in each tail that is treated as outliers.
OUTLIER_SHARE = 0.002
# Bucket boundaries for ``tenure``, in days since signup.
TENURE_BANDS = (0, 30, 90, 365)

# General factors are fitted first, so service and time effects are not attributed to individuals.
# Service outcomes depend on the operator, while cancellations also depend on the customer.
SERVICE_STAGES = (
    ("service_category", "hour", "weekday", "tenure", "is_local"),
    ("operator_id",),
)
BOOKING_STAGES = (*SERVICE_STAGES, ("customer_id",))


def cancellation_risk(tables: Tables, cutoff: date) -> DataFrame:
    """Predict ``p_cancelled`` for each request on or after ``cutoff``."""
    scored_df = _predict(
        tables, cutoff, (~is_served()).cast("int"), BOOKING_STAGES, default=0.5
    )
    return scored_df.select("request_id", _clamped_probability().alias("p_cancelled"))


def overrun_risk(tables: Tables, cutoff: date) -> DataFrame:
    """Predict ``p_late`` (overrun probability if served) for requests on or after ``cutoff``."""
    is_late = when(is_served(), col("status") == LATE).cast("int")
    scored_df = _predict(tables, cutoff, is_late, SERVICE_STAGES, default=0.5)
    return scored_df.select("request_id", _clamped_probability().alias("p_late"))


def expected_duration(tables: Tables, cutoff: date) -> DataFrame:
    """Return ``predicted_min`` (minutes if served) for each request on or after ``cutoff``."""
    # Winsorize durations so that data entry errors do not skew the means.
    duration = served_duration()
    percentiles = percentile(duration, [OUTLIER_SHARE, 1 - OUTLIER_SHARE])
    (bounds,) = (
        tables.table("requests").filter(is_before(cutoff)).agg(percentiles).first()
    )
    target = clamp(duration, *bounds) if bounds else duration
    scored_df = _predict(tables, cutoff, target, SERVICE_STAGES, default=0.0)
    predicted_minutes = F.round(greatest("prediction", lit(0)), 2)
    return scored_df.select("request_id", predicted_minutes.alias("predicted_min"))


def _predict(
    tables: Tables,
    cutoff: date,
    target: Column,
    stages: Sequence[Sequence[str]],
    default: float,
) -> DataFrame:
    """Train on non-null ``target`` values before ``cutoff`` and score requests on or after it."""
    factors = [factor for stage in stages for factor in stage]
    is_train = is_before(cutoff)
    # To prevent target leakage, only training rows keep the label and only scoring rows the ID.
    label = when(is_train, target).alias("outcome")
    scoring_id = when(~is_train, col("request_id")).alias("request_id")
    df = materialize(
        _with_factors(tables).select(*factors, label, scoring_id), "factors"
    )
    model = CredibilityModel.fit(
        df.filter(isnotnull("outcome")), "outcome", stages, default
    )
    return model.predict(df.filter(isnotnull("request_id")))


def _with_factors(tables: Tables) -> DataFrame:
    """Add the factor columns to requests, dropping those with no matching operator."""
    customers = tables.table("customers").withColumnRenamed("zone", "home_zone")
    days_since_signup = datediff(request_day(), "signup_date")
    return (
        tables.table("requests")
        .join(tables.table("operators"), "operator_id")
        .join(customers, "customer_id", "left")
        .withColumns(
            {
                "hour": hour("requested_at"),
                "weekday": weekday(request_day()),
                "tenure": sum(
                    (days_since_signup >= days).cast("int") for days in TENURE_BANDS
                ),
                "is_local": col("home_zone") == col("zone"),
            }
        )
    )


def _clamped_probability() -> Column:
    return F.round(clamp(col("prediction"), 1 - MAX_PROBABILITY, MAX_PROBABILITY), 6)
