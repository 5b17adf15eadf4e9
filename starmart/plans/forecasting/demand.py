"""Forecast daily demand per zone as baseline level * weekday share * seasonal factor.

The level is the zone's mean over the last four weeks. Weekday shares come from the zone's last
quarter, shrunk towards the global shares for low-volume zones. The seasonal factor is the change in
total demand over the same weeks a year earlier. Weekday shares and seasonality use medians across
weeks, so a single outlier day does not skew the forecast.
"""

from collections import Counter
from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    when,
)

from starmart.functions.dates import date_literal, is_before, request_day
from starmart.functions.measures import zero_if_null
from starmart.sources.scratch import materialize

WEEKDAYS = range(7)
WEEKS_PER_YEAR = 52
LEVEL_WEEKS = 4
PATTERN_WEEKS = 13
# Requests in a typical week at which a zone's own weekday pattern gets 50% weight.
PATTERN_PRIOR = 200
# Requests per week at which last year's seasonal change gets 50% weight.
SEASON_PRIOR = 100
MAX_SEASONAL_CHANGE = 1.5


def forecast_demand(
    requests: DataFrame, operators: DataFrame, cutoff: date, horizon_weeks: int = 4
) -> DataFrame:
    """Return a daily request ``forecast`` from ``cutoff`` onwards for each zone seen before it."""
    daily_df = materialize(_daily_demand(requests, operators, cutoff), "daily-demand")
    daily_totals = _overall_daily_counts(daily_df)

    day = date_add(date_literal(cutoff), col("days_ahead"))
    zone_week_total = aggregate("usual_week", lit(0).cast("bigint"), Column.__add__)
    prior = PATTERN_PRIOR * get(lit(_weekday_shares(daily_totals)), F.weekday(day))
    share = (get("usual_week", F.weekday(day)) + prior) / (
        zone_week_total + PATTERN_PRIOR
    )
    forecast = (
        col("weekly_level") * share * _seasonal_factor(daily_totals, horizon_weeks)
    )
    return (
        _zone_baselines(daily_df)
        .withColumn("days_ahead", explode(sequence(lit(0), lit(7 * horizon_weeks - 1))))
        .select("zone", day.alias("calendar_date"), forecast.alias("forecast"))
    )


def _daily_demand(requests: DataFrame, operators: DataFrame, cutoff: date) -> DataFrame:
    """Count requests before ``cutoff`` by ``zone``, ``weeks_ago`` and ``weekday``."""
    weeks_ago = ceil(datediff(date_literal(cutoff), request_day()) / 7)
    return (
        requests.filter(is_before(cutoff))
        .join(operators, "operator_id")
        .groupBy(
            "zone",
            weeks_ago.alias("weeks_ago"),
            F.weekday(request_day()).alias("weekday"),
        )
        .count()
    )


def _zone_baselines(daily_df: DataFrame) -> DataFrame:
    """Compute each zone's ``weekly_level`` and ``usual_week`` (median count per weekday)."""
    weeks_ago = col("weeks_ago")
    count = col("count")

    def median_count(weekday: int) -> Column:
        is_recent = (weeks_ago <= PATTERN_WEEKS) & (col("weekday") == weekday)
        # At most one count per week. Days with no requests have no row, and would sort last.
        counts_desc = sort_array(collect_list(when(is_recent, count)), asc=False)
        return zero_if_null(get(counts_desc, PATTERN_WEEKS // 2))

    level = zero_if_null(F.sum(when(weeks_ago <= LEVEL_WEEKS, count))) / LEVEL_WEEKS
    return daily_df.groupBy("zone").agg(
        level.alias("weekly_level"),
        array(*map(median_count, WEEKDAYS)).alias("usual_week"),
    )


def _overall_daily_counts(daily_df: DataFrame) -> Counter:
    """Collect request totals across zones by ``(weeks_ago, weekday)``, for at most 392 days."""
    recent_df = daily_df.filter(col("weeks_ago") <= WEEKS_PER_YEAR + LEVEL_WEEKS)
    rows = recent_df.groupBy("weeks_ago", "weekday").sum("count").collect()
    return Counter({(weeks_ago, weekday): count for weeks_ago, weekday, count in rows})


def _weekday_shares(daily_totals: Counter) -> list[float]:
    weeks = range(1, PATTERN_WEEKS + 1)
    medians = [
        median(daily_totals[week, weekday] for week in weeks) + 0.01
        for weekday in WEEKDAYS
    ]
    return [count / sum(medians) for count in medians]


def _seasonal_factor(daily_totals: Counter, horizon_weeks: int) -> float:
    """Estimate the ratio of forecast-window to baseline-window demand one year earlier."""
    weeks_ago = range(
        WEEKS_PER_YEAR + LEVEL_WEEKS, max(WEEKS_PER_YEAR - horizon_weeks, 0), -1
    )
    weekly_totals = [
        sum(daily_totals[week, day] for day in WEEKDAYS) for week in weeks_ago
    ]
    if not all(weekly_totals):
        # A week with no requests indicates missing data rather than seasonality.
        return 1.0
    before = median(weekly_totals[:LEVEL_WEEKS])
    after = median(weekly_totals[LEVEL_WEEKS:])
    ratio = (after + SEASON_PRIOR) / (before + SEASON_PRIOR)
    return min(max(ratio, 1 / MAX_SEASONAL_CHANGE), MAX_SEASONAL_CHANGE)
