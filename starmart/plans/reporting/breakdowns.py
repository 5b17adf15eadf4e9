"""Request counts by time, zone, service and status.

Cancelled requests are included. Only observed values appear: gaps in a series are not filled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, row_number, try_divide

from starmart.functions import dates
from starmart.functions.measures import percentage, request_count, revenue, zero_if_null
from starmart.schema import CANCELLED, COMPLETED, LATE


def count_requests_by(view: DataFrame, key: Column | str) -> DataFrame:
    """Count ``requests`` grouped and sorted by ``key``."""
    counts = view.groupBy(key).agg(request_count())
    return counts.orderBy(counts[0])


def with_percentage(counts: DataFrame) -> DataFrame:
    """Add ``requests_pct``, each row's percentage of total ``requests``."""
    total_requests = counts.agg(F.sum("requests")).scalar()
    return counts.withColumn(
        "requests_pct", percentage(col("requests"), total_requests)
    )


def status_counts(view: DataFrame) -> DataFrame:
    """Return one row with the ``completed``, ``cancelled`` and ``late`` request counts."""
    statuses = {"completed": COMPLETED, "cancelled": CANCELLED, "late": LATE}
    return view.agg(
        *(
            count_if(col("status") == status).alias(name)
            for name, status in statuses.items()
        )
    )


def zone_trend(view: DataFrame) -> DataFrame:
    """Return monthly requests and revenue per zone, with prior-month and prior-year counts."""
    monthly_totals = view.groupBy(
        "zone", dates.month_start(dates.request_day()).alias("first_day")
    ).agg(request_count(), revenue())
    # Each zone has one row per month here, so the window partitions are small.
    month_window = Window.partitionBy("zone").orderBy(
        dates.month_index(col("first_day"))
    )

    def lag_requests(months: int) -> Column:
        return zero_if_null(
            F.sum("requests").over(month_window.rangeBetween(-months, -months))
        )

    return monthly_totals.select(
        "zone",
        dates.month_label(col("first_day")).alias("month"),
        "requests",
        "revenue",
        lag_requests(1).alias("previous_requests"),
        lag_requests(12).alias("year_ago_requests"),
    ).withColumn("growth", try_divide("requests", "previous_requests") - 1)


def weekly_profile(requests: DataFrame) -> DataFrame:
    """Return demand by weekday and hour, averaged over that weekday's dates with any requests."""
    day = col("day")
    hour = F.hour("requested_at").alias("hour_of_day")
    hourly_counts = requests.groupBy(dates.request_day().alias("day"), hour).count()
    # After this aggregation, the data is bounded to at most 24 rows per day.
    is_first_of_day = (
        row_number().over(Window.partitionBy(day).orderBy("hour_of_day")) == 1
    )
    profile = (
        hourly_counts.withColumn("first_of_day", is_first_of_day)
        .groupBy(
            dates.weekday_name(day).alias("weekday_name"),
            "hour_of_day",
            dates.weekend_flag(day).alias("is_weekend"),
        )
        .agg(
            F.sum("count").alias("requests"),
            count_if("first_of_day").alias("days_opened"),
        )
    )
    calendar_days = F.sum("days_opened").over(Window.partitionBy("weekday_name"))
    return (
        profile.withColumn("calendar_days", calendar_days)
        .withColumn("requests_per_day", col("requests") / col("calendar_days"))
        .drop("days_opened")
    )
