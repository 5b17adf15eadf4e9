"""The calendar dimension, the star join, and filtering and grouping by report slice."""

import operator
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, explode, getbit, lit, when, year

from starmart.functions import dates
from starmart.operators.partitions import estimate_num_partitions
from starmart.schema import CALENDAR, REQUESTS, TableSpec
from starmart.sources.tables import Tables

SLICE_COLUMNS = ("zone", "month", "service_category")
VIEW_COLUMNS = (
    *REQUESTS.columns,
    "date_key",
    "supplier_name",
    "supply_category",
    "service_category",
    "zone",
    "month",
)

# Once exploded across all slices, a request takes about 100 times its on-disk size in memory.
SLICED_BYTES_PER_TASK = 2 * 1024**2


@dataclass(frozen=True)
class Selection:
    """Values of the dashboard's three filters. None means all; other values match exactly."""

    zone: str | None = None
    month: str | None = None
    service_category: str | None = None

    def matches(self) -> Column:
        """Return the filter predicate for rows of the analysis view.

        A month filter prunes partitions if ``month`` is a stored column, and otherwise skips the
        fact table's row groups by timestamp.
        """
        in_month = lit(True) if self.month is None else dates.is_in_month(self.month)
        return self.matches_slice() & in_month

    def matches_slice(self) -> Column:
        """Return the predicate for aggregated rows, which have slice columns but no timestamp."""
        filters = (
            col(name) == value
            for name, value in asdict(self).items()
            if value is not None
        )
        return reduce(operator.and_, filters, lit(True))


NO_FILTERS = Selection()


def with_date_columns(requests: DataFrame) -> DataFrame:
    """Add ``date_key`` and ``month`` if missing. A stored month is kept for partition pruning."""
    day = dates.request_day()
    derived = {"date_key": dates.date_key, "month": dates.month_label}
    return requests.withColumns(
        {
            name: derive(day)
            for name, derive in derived.items()
            if name not in requests.columns
        }
    )


def build_calendar(requests: DataFrame) -> DataFrame:
    """Build the calendar dimension, with one row per distinct request date and no other dates."""
    days = (
        requests.select(dates.request_day().alias("calendar_date")).dropna().distinct()
    )
    day = col("calendar_date")
    return days.select(
        dates.date_key(day).alias("date_key"),
        day,
        year(day).alias("year"),
        F.month(day).alias("month_num"),
        dayofmonth(day).alias("day_num"),
        dates.weekday_name(day).alias("weekday_name"),
        dates.weekend_flag(day).alias("is_weekend"),
    )


def get_star_table(tables: Tables, spec: TableSpec) -> DataFrame:
    """Return a star schema table, deriving the calendar or the fact's date columns if missing."""
    if spec is CALENDAR and spec.name not in tables:
        return build_calendar(tables.table(REQUESTS.name))
    df = tables.table(spec.name)
    return with_date_columns(df) if spec is REQUESTS else df


def star_join(
    requests: DataFrame, suppliers: DataFrame, operators: DataFrame
) -> DataFrame:
    """Build the analysis view by inner-joining requests to the operator and supplier dimensions.

    ``zone`` is the operator's zone, where the service is provided. The dimensions grow with the
    business, so there is no broadcast hint: Spark broadcasts a dimension if it is small enough, and
    otherwise splits skewed supplier or operator partitions at run time.
    """
    return (
        with_date_columns(requests)
        .join(operators, "operator_id")
        .join(suppliers.drop("zone"), "supplier_id")
        .select(*VIEW_COLUMNS)
    )


def build_analysis_view(tables: Tables) -> DataFrame:
    """Build the analysis view from one snapshot of the star schema."""
    return star_join(
        tables.table("requests"), tables.table("suppliers"), tables.table("operators")
    )


def group_by_finest_slice(view: DataFrame, *keys: str) -> GroupedData:
    """Group by zone, month, service and ``keys``, after repartitioning into fixed-size tasks.

    With a high-cardinality key such as the customer, there are nearly as many groups as requests.
    Map-side aggregation would save little and make each task hold its entire input split, which
    cannot be smaller than a row group. A hot key is distributed across its slices.
    """
    group_cols = (*SLICE_COLUMNS, *keys)
    num_partitions = estimate_num_partitions(view, bytes_per_task=SLICED_BYTES_PER_TASK)
    return view.repartition(num_partitions, *group_cols).groupBy(*group_cols)


def cube_by_slice(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` within every filter combination; a null slice column means all values.

    ``df`` has one row per ``keys``, zone, month and service, and each contributes to eight slices.
    Rows are repartitioned by key before the explode, so the grouping needs no further shuffle,
    whereas grouping sets would shuffle eight times as many rows. The partition count is derived
    from the input size, because AQE would size partitions for the rows before the explode.
    """
    filter_mask = explode(lit(list(range(2 ** len(SLICE_COLUMNS)))))
    masked_cols = {
        name: when(getbit("filters_on", lit(bit)) == 1, col(name))
        for bit, name in enumerate(SLICE_COLUMNS)
    }
    if keys:
        num_partitions = estimate_num_partitions(
            df, bytes_per_task=SLICED_BYTES_PER_TASK
        )
        df = df.repartition(num_partitions, *keys)
    exploded = df.withColumn("filters_on", filter_mask).withColumns(masked_cols)
    return exploded.groupBy(*SLICE_COLUMNS, *keys)
