"""Dashboard panel data in long format: ``panel``, ``label`` and ``value``."""

from collections.abc import Callable, Iterable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, when

from starmart.operators.frames import literal_rows, union_all
from starmart.operators.star import (
    NO_FILTERS,
    SLICE_COLUMNS,
    Selection,
    build_analysis_view,
)
from starmart.plans.reporting.breakdowns import with_percentage
from starmart.plans.reporting.indicators import (
    unpivot_indicators,
    fact_indicators,
    compute_indicators,
)
from starmart.plans.reporting.panel_counts import compute_panel_counts
from starmart.plans.reporting.suppliers import (
    revenue_per_name,
    top_suppliers_by_revenue,
)
from starmart.schema import REVENUE_TYPE, STATUSES
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.tables import Tables

# Label of each filter's "all" option, which disables the filter.
ALL_LABELS = {"zone": "Tutte", "month": "Tutti", "service_category": "Tutte"}


class Dashboard:
    """Serves panels for any number of filter selections from one warehouse snapshot.

    The star join is materialized once to a scratch table, partitioned by month and sorted by zone
    and service, so queries can skip most non-matching data. Returned DataFrames read from that
    table and are only valid until the next ``reload`` or ``close``.

    Args:
        open_tables: Callable that opens the latest snapshot, such as ``warehouse.current``. Called
            on initialization and by ``reload``; data loaded between calls is not visible.
    """

    def __init__(self, open_tables: Callable[[], Tables]):
        self._open_tables = open_tables
        self._scratch = ExitStack()
        self.reload()

    def panels(self, selection: Selection = NO_FILTERS) -> DataFrame:
        """Return all panels for the given filter selection."""
        return _build_panels(self._overall, self._view, selection)

    def filter_choices(self) -> DataFrame:
        """Return the available options for each filter."""
        return filter_choices(self._view)

    def reload(self) -> None:
        """Refresh the dashboard from the latest warehouse snapshot."""
        tables = self._open_tables()
        requests = tables.table("requests")
        view = build_dashboard_view(tables).hint("rebalance", "month")
        clustered = view.sortWithinPartitions("month", "zone", "service_category")
        jobs = [
            partial(materialize, clustered, "view", partition_by="month"),
            partial(materialize, fact_indicators(requests), "fact-indicators"),
        ]
        with scratch_scope() as scratch:
            self._view, self._overall = run_concurrently(requests.sparkSession, jobs)
            self.close()
            self._scratch = scratch.pop_all()

    def close(self) -> None:
        """Remove the dashboard's scratch tables."""
        self._scratch.close()


def build_dashboard_view(tables: Tables) -> DataFrame:
    """Build the analysis view with only the columns that the panels need."""
    panel_columns = (
        "customer_id",
        "supplier_name",
        "requested_at",
        "amount",
        "duration_min",
        "status",
    )
    return build_analysis_view(tables).select(*SLICE_COLUMNS, *panel_columns)


def panels(tables: Tables, selection: Selection = NO_FILTERS) -> DataFrame:
    """Compute all panels for one selection using a single star join with filter pushdown.

    ``global`` contains the indicators for the entire fact table and ignores the filters. ``kpi``,
    ``top_supplier``, ``zone``, ``category``, ``category_pct``, ``hour``, ``status`` and ``trend``
    are filtered by the selection. ``trend`` is daily if a month is selected, otherwise monthly.
    """
    filtered = materialize(
        build_dashboard_view(tables).filter(selection.matches()), "slice"
    )
    return _build_panels(fact_indicators(tables.table("requests")), filtered, selection)


def sort_for_display(panels_df: DataFrame) -> DataFrame:
    """Sort panels for display: top suppliers by descending revenue, all others by label."""
    is_ranking = col("panel") == "top_supplier"
    return panels_df.orderBy("panel", when(is_ranking, -col("value")), "label")


def filter_choices(view: DataFrame) -> DataFrame:
    """List each filter's options, numbered by ``place``: "all", then the sorted distinct values."""
    values = view.unpivot([], list(SLICE_COLUMNS), "filter_name", "choice").distinct()
    # Zone, month and service have low cardinality, so the window stays small at any request volume.
    position = row_number().over(Window.partitionBy("filter_name").orderBy("choice"))
    value_options = values.select("filter_name", position, "choice")
    no_filter_options = literal_rows(
        view.sparkSession,
        [(name, 0, label) for name, label in ALL_LABELS.items()],
        "filter_name string, place int, choice string",
    )
    return no_filter_options.union(value_options)


def selection_from_choices(choices: Iterable[tuple[str, int, str]]) -> Selection:
    """Build a selection from ``filter_choices`` rows. A ``place`` of 0 disables that filter."""
    return Selection(**{name: choice for name, position, choice in choices if position})


def assemble_panels(
    global_kpis: DataFrame,
    selection_kpis: DataFrame,
    top_suppliers: DataFrame,
    counts: DataFrame,
) -> DataFrame:
    """Combine the indicators, top suppliers and request counts into one DataFrame of panels.

    Args:
        global_kpis: Single row of indicators for the entire fact table.
        selection_kpis: Single row of indicators for the selection.
        top_suppliers: ``supplier_name`` and ``revenue`` of the selection's top suppliers.
        counts: The selection's ``requests`` by ``panel`` and ``label``. Duplicate keys are summed.
    """
    status_defaults = literal_rows(
        counts.sparkSession,
        [("status", status, 0) for status in STATUSES],
        "panel string, label string, requests bigint",
    )
    by_label = counts.unionByName(status_defaults).groupBy("panel", "label")
    counts = by_label.agg(F.sum("requests").alias("requests"))
    category_shares = with_percentage(counts.filter(col("panel") == "category"))
    panel_specs = [
        (unpivot_indicators(global_kpis), lit("global"), "metric", "value"),
        (unpivot_indicators(selection_kpis), lit("kpi"), "metric", "value"),
        (top_suppliers, lit("top_supplier"), "supplier_name", "revenue"),
        (counts, col("panel"), "label", "requests"),
        (category_shares, lit("category_pct"), "label", "requests_pct"),
    ]
    return union_all(
        df.select(panel, label, col(value).cast(REVENUE_TYPE)).toDF(
            "panel", "label", "value"
        )
        for df, panel, label, value in panel_specs
    )


def _build_panels(
    global_kpis: DataFrame, view: DataFrame, selection: Selection
) -> DataFrame:
    filtered = view.filter(selection.matches())
    counts = compute_panel_counts(filtered, by_day=selection.month is not None)
    return assemble_panels(
        global_kpis,
        compute_indicators(filtered),
        top_suppliers_by_revenue(revenue_per_name(filtered)),
        counts,
    )
