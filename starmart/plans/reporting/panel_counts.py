"""Request counts for the dashboard panels, as ``requests`` by ``panel`` and ``label``.

All count panels are derived from one aggregation by slice, period and hour, so the requests are
scanned only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    hour,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from starmart.functions.dates import hour_label, request_day
from starmart.functions.measures import request_count
from starmart.operators.star import SLICE_COLUMNS, cube_by_slice
from starmart.schema import STATUSES


def compute_panel_counts(df: DataFrame, *, by_day: bool) -> DataFrame:
    """Count requests for the trend, zone, category, hour and status panels. Labels may repeat."""
    label_columns = {
        "trend": "period",
        "zone": "zone",
        "category": "service_category",
        "hour": "hour",
    }
    return _count_per_hour(df, request_day() if by_day else col("month")).select(
        _explode_panel_entries(label_columns)
    )


def counts_per_slice(view: DataFrame) -> DataFrame:
    """Compute every selection's trend, hour and status panels. A null slice column means "all"."""
    label_columns = {"day": "period", "month": "month", "hour": "hour"}
    total_requests = F.sum("requests").alias("requests")
    base_counts = (
        _count_per_hour(view, request_day())
        .select(*SLICE_COLUMNS, _explode_panel_entries(label_columns))
        .groupBy(*SLICE_COLUMNS, "panel", "label")
        .agg(total_requests)
    )
    counts = cube_by_slice(base_counts, "panel", "label").agg(total_requests)

    panel = col("panel")
    unused_trend = when(isnull("month"), "day").otherwise("month")
    return counts.filter(panel != unused_trend).withColumn(
        "panel", when(panel.isin("day", "month"), "trend").otherwise(panel)
    )


def _count_per_hour(df: DataFrame, period: Column) -> DataFrame:
    """Count requests by the slice columns, ``period`` and ``hour``, in total and per status."""
    by_status = array(*(count_if(col("status") == status) for status in STATUSES))
    return (
        df.groupBy(
            *SLICE_COLUMNS, period.alias("period"), hour("requested_at").alias("hour")
        )
        .agg(request_count(), by_status.alias("by_status"))
        .withColumns(
            {"period": col("period").cast("string"), "hour": hour_label(col("hour"))}
        )
    )


def _explode_panel_entries(label_columns: dict[str, str]) -> Column:
    """Explode a ``_count_per_hour`` row into a row per status and per ``label_columns`` panel."""
    entries = [
        (panel, col(column), col("requests")) for panel, column in label_columns.items()
    ]
    for index, status in enumerate(STATUSES):
        entries.append(("status", lit(status), col("by_status")[index]))
    structs = (
        struct(lit(panel).alias("panel"), label.alias("label"), count.alias("requests"))
        for panel, label, count in entries
    )
    return inline(array(*structs))
