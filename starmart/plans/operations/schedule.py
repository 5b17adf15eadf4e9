"""Schedule analysis: double bookings and peak concurrency.

A *job* is a served request with a positive duration. It starts at the requested time, runs for
that many wall-clock minutes, and may span multiple days.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from starmart.functions.dates import minutes_between, add_minutes
from starmart.functions.measures import is_served
from starmart.operators.intervals import overlapping_pairs, count_active_at_starts


def extract_jobs(requests: DataFrame) -> DataFrame:
    """Return served requests with a positive duration as ``start``/``end`` intervals."""
    start = col("requested_at")
    duration = col("duration_min")
    return requests.filter(is_served() & (duration > 0)).select(
        "request_id",
        "operator_id",
        start.alias("start"),
        add_minutes(start, duration).alias("end"),
    )


def double_bookings(requests: DataFrame) -> DataFrame:
    """Return each pair of overlapping jobs for the same operator, with the overlap in minutes."""
    return overlapping_pairs(
        extract_jobs(requests), "operator_id", "request_id"
    ).select(
        col("first").alias("first_request_id"),
        col("second").alias("second_request_id"),
        "operator_id",
        minutes_between(col("start"), col("end")).alias("overlap_minutes"),
    )


def peak_load(requests: DataFrame, operators: DataFrame) -> DataFrame:
    """Return the jobs started, peak concurrency and earliest peak time per zone and day.

    Concurrency is measured only at job start times.
    """
    jobs = extract_jobs(requests).join(
        operators.select("operator_id", "zone"), "operator_id"
    )
    start_time = col("instant")
    active_count = col("running")
    return (
        count_active_at_starts(jobs, "zone")
        .groupBy("zone", start_time.cast("date").alias("calendar_date"))
        .agg(
            F.sum("started").alias("jobs_started"),
            F.max(active_count).alias("peak_jobs"),
            min_by(start_time, struct(-active_count, start_time)).alias("peak_at"),
        )
    )
