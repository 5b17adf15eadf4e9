"""Predict which customers will make another request.

The model is trained on the previous period, whose labels are known by the cutoff. Features come
from each customer's history before that period, and the label is whether they made a request in it.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    log1p,
    struct,
    when,
)

from starmart.functions.dates import date_literal, is_before, request_day
from starmart.sources.scratch import materialize

QUARTER_DAYS = 92


def predict_return_probability(
    requests: DataFrame, cutoff: date, horizon_days: int = QUARTER_DAYS
) -> DataFrame:
    """Predict ``p_return`` within the horizon for each customer seen before ``cutoff``."""
    train_cutoff = cutoff - timedelta(days=horizon_days)
    history_df = materialize(
        requests.filter(is_before(cutoff))
        .groupBy("customer_id")
        .agg(
            _aggregate_history(cutoff, horizon_days).alias("now"),
            _aggregate_history(train_cutoff, horizon_days).alias("then"),
            bool_or(~is_before(train_cutoff)).cast("int").alias("returned"),
        ),
        "customer-histories",
    )
    probability = _fit_return_model(
        history_df.select("then.*", "returned").filter(col("past_requests") > 0)
    )
    return history_df.select("customer_id", "now.*").select(
        "customer_id", "past_requests", "idle_days", probability.alias("p_return")
    )


def _aggregate_history(as_of: date, horizon_days: int) -> Column:
    """Aggregate a customer's requests before ``as_of`` into frequency, recency and tenure."""
    days_ago = when(is_before(as_of), datediff(date_literal(as_of), request_day()))
    return struct(
        count(days_ago).alias("past_requests"),
        count_if(days_ago <= horizon_days).alias("recent_requests"),
        F.min(days_ago).alias("idle_days"),
        F.max(days_ago).alias("known_days"),
    )


def _features() -> list[Column]:
    # Expected number of requests during the idle period, at the customer's historical rate.
    missed_requests = col("past_requests") * col("idle_days") / col("known_days")
    count_cols = (
        "past_requests",
        "recent_requests",
        "idle_days",
        "known_days",
        missed_requests,
    )
    return [*map(log1p, count_cols), col("idle_days") / 365]


def _fit_return_model(train_df: DataFrame) -> Column:
    """Fit the model and express the return probability in terms of the customer history columns."""
    total, positives = train_df.agg(count("*"), count_if(col("returned") == 1)).first()
    if positives in (0, total):
        # With fewer than two classes, fall back to the smoothed base rate, decayed by idle time.
        return (positives + 1) / (total + 2) / (1 + col("idle_days") / 365)

    estimator = LogisticRegression(
        labelCol="returned", regParam=1e-3, maxIter=20, tol=1e-4
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(array(*_features())))
    )
    # Round the coefficients, because their last digits depend on task completion order.
    terms = (
        round(float(weight), 6) * x
        for weight, x in zip(model.coefficients, _features())
    )
    return 1 / (1 + exp(-sum(terms, round(model.intercept, 6))))
