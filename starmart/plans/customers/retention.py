"""Customer activity and retention over time. A request of any status counts as activity.

Requests are first aggregated per customer and day or month. This bounds each customer's row count
by the number of calendar periods, so a window partitioned by customer is safe from skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from starmart.functions.dates import month_label, month_index, month_start, request_day
from starmart.functions.measures import percentage, request_count, zero_if_null
from starmart.operators.partitions import estimate_num_partitions
from starmart.sources.scratch import materialize

JOINED_BYTES_PER_TASK = 16 * 1024**2


def cohort_retention(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the active fraction of each monthly signup cohort by ``months_since`` signup.

    The customers table is never broadcast. It compresses so well that Spark would mistake millions
    of rows for a small table, and every task would hold all of them in memory.
    """
    members = customers.select(
        "customer_id", month_start(col("signup_date")).alias("joined")
    )
    cohort_sizes = members.groupBy("joined").agg(F.count("*").alias("cohort_size"))
    activity = requests.groupBy(
        "customer_id", month_index(request_day()).alias("month")
    ).count()
    months_since = (col("month") - month_index(col("joined"))).alias("months_since")
    num_partitions = estimate_num_partitions(
        customers, requests, bytes_per_task=JOINED_BYTES_PER_TASK
    )
    return (
        activity.repartition(num_partitions, "customer_id")
        .join(
            members.repartition(num_partitions, "customer_id").hint("merge"),
            "customer_id",
        )
        .groupBy("joined", months_since)
        .agg(F.count("*").alias("active_customers"), F.sum("count").alias("requests"))
        .join(cohort_sizes, "joined")
        .select(
            month_label(col("joined")).alias("cohort"),
            "months_since",
            "cohort_size",
            "active_customers",
            "requests",
            (col("active_customers") / col("cohort_size")).alias("retention"),
        )
    )


def monthly_growth_accounting(requests: DataFrame) -> DataFrame:
    """Count new, retained and reactivated customers per month, and churn since the prior month."""
    month = col("first_day")
    activity = requests.select(
        "customer_id", month_start(request_day()).alias("first_day")
    )
    last_seen = lag(month).over(Window.partitionBy("customer_id").orderBy(month))
    previous_month = add_months(month, -1)
    counts = (
        activity.distinct()
        .withColumn("last_seen", last_seen)
        .groupBy(month)
        .agg(
            F.count("*").alias("active_customers"),
            count_if(isnull("last_seen")).alias("new_customers"),
            count_if(col("last_seen") == previous_month).alias("retained_customers"),
            count_if(col("last_seen") < previous_month).alias("won_back_customers"),
        )
    )
    counts = materialize(counts, "monthly-flows")
    lagged = counts.select(add_months(month, 1), "active_customers").toDF(
        "first_day", "before"
    )
    return counts.join(lagged, "first_day", "left").select(
        month_label(month).alias("month"),
        *counts.columns[1:],
        (zero_if_null("before") - col("retained_customers")).alias("lost_customers"),
    )


def rolling_activity(requests: DataFrame, days: int = 30) -> DataFrame:
    """Return exact active and returning customer counts over the last ``days``, per request date.

    To avoid exploding each request into every window that contains it, each customer-day records
    how many days the customer stays active and returning, up to their next active day. These spans
    are counted by start date and length, and only the counts are exploded across windows.
    """
    day, count = col("day"), col("requests")
    activity = requests.groupBy("customer_id", request_day().alias("day")).agg(
        request_count()
    )
    customer_window = Window.partitionBy("customer_id").orderBy(day)
    active_days = least(datediff(lead(day).over(customer_window), day), lit(days))
    # A customer counts as returning while their second most recent request is in the window.
    prev_day = when(count > 1, day).otherwise(lag(day).over(customer_window))
    returning_days = least(
        active_days, coalesce(days - datediff(day, prev_day), lit(0))
    )

    spans = (
        activity.select(
            day, count, active_days.alias("active"), returning_days.alias("returning")
        )
        .groupBy(day, "active", greatest("returning", lit(0)).alias("returning"))
        .agg(F.count("*").alias("visits"), F.sum(count).alias("requests"))
    )
    active_count, returning_count = (
        F.sum(when(col("age") < col(state), col("visits")).otherwise(0))
        for state in ("active", "returning")
    )
    return (
        spans.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add(day, col("age")).alias("calendar_date"))
        .agg(
            F.sum(count).alias("requests"),
            active_count.alias("active_customers"),
            returning_count.alias("returning_customers"),
            percentage(returning_count, active_count).alias("returning_pct"),
            F.min("age").alias("quiet_days"),
        )
        .filter(col("quiet_days") == 0)
        .drop("quiet_days")
    )
