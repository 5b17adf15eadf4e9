"""Prediction queries over the typed tables in a data folder.

The default cutoffs hold out the end of 2025, so predictions can be backtested against actuals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.forecasting import demand, outcomes, returns
from starmart.sources.tables import DataFolder

LAST_QUARTER = date(2025, 10, 1)
LAST_FOUR_WEEKS = date(2025, 12, 4)


def predict_cancellation(
    spark: SparkSession, data_dir: str, *, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Predict the cancellation probability of each request on or after the cutoff."""
    return outcomes.cancellation_risk(DataFolder(spark, data_dir), cutoff)


def predict_late_service(
    spark: SparkSession, data_dir: str, *, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Predict the probability that each request on or after the cutoff overruns, if served."""
    return outcomes.overrun_risk(DataFolder(spark, data_dir), cutoff)


def predict_duration(
    spark: SparkSession, data_dir: str, *, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Predict the duration in minutes of each request on or after the cutoff."""
    return outcomes.expected_duration(DataFolder(spark, data_dir), cutoff)


def predict_customer_return(
    spark: SparkSession, data_dir: str, *, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Predict each existing customer's probability of returning in the quarter after the cutoff."""
    return returns.predict_return_probability(
        DataFolder(spark, data_dir).table("requests"), cutoff
    )


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, *, cutoff: date = LAST_FOUR_WEEKS
) -> DataFrame:
    """Forecast daily requests per zone for the four weeks starting at the cutoff."""
    source = DataFolder(spark, data_dir)
    return demand.forecast_demand(
        source.table("requests"), source.table("operators"), cutoff
    )
