"""Pre-load data quality checks for raw text exports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hll_sketch_estimate, length

from starmart.functions.sketches import distinct_sketch
from starmart.functions.text import null_if_empty, trim_cell
from starmart.operators import cleaning
from starmart.operators.frames import literal_rows, stack
from starmart.operators.validation import find_duplicate_keys, find_orphan_keys
from starmart.schema import REQUESTS, TableSpec


def invalid_statuses(raw: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each normalized status that cleaning drops as invalid."""
    invalid_df = cleaning.normalize(raw, REQUESTS).filter(~cleaning.has_valid_status())
    return invalid_df.groupBy("status").agg(_row_count())


def duplicate_keys(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the primary keys that are still duplicated after cleaning."""
    return find_duplicate_keys(cleaning.clean(raw, spec), spec.key)


def missing_values(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the total, null and blank rows for each required column after cleaning."""

    def build_count_exprs(name: str) -> list[Column]:
        text = col(
            cleaning.unparsed_column_name(name) if name in spec.formatted else name
        )
        return [
            count("*").alias("cleaned_rows"),
            count_if(cleaning.is_missing(spec, name)).alias("null_rows"),
            count_if(text == "").alias("blank_rows"),
        ]

    column_counts = stack(
        "column_name", {name: build_count_exprs(name) for name in spec.required}
    )
    return cleaning.clean(raw, spec).select(column_counts)


def find_orphan_ids(exports: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Find foreign keys in cleaned requests that match no exported dimension row, valid or not."""
    parents = {
        spec: cleaning.trim_cells(exports[spec], spec) for spec in REQUESTS.parents
    }
    return find_orphan_keys(cleaning.clean(exports[REQUESTS], REQUESTS), parents)


def find_unparseable_values(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Count each unparseable ``bad_value`` per formatted column, among rows that pass cleaning."""
    unparsed_columns = {
        name: [col(cleaning.unparsed_column_name(name)).alias("bad_value")]
        for name in spec.formatted
    }
    bad_values = (
        cleaning.parse(raw, spec)
        .select(stack("column_name", unparsed_columns))
        .dropna()
    )
    return bad_values.groupBy("column_name", "bad_value").agg(_row_count())


def column_profile(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Profile each column of a raw export: nulls, padding, maximum length and distinct count.

    The distinct count is approximate, so the profile takes one pass and shuffles no raw rows.
    """
    cell = col("cell")
    cell_exprs = {
        name: [null_if_empty(col(name)).alias("cell")] for name in spec.columns
    }
    column_stats = (
        raw.select(stack("column_name", cell_exprs))
        .groupBy("column_name")
        .agg(
            _row_count(),
            count_if(cell.isNull()).alias("null_cells"),
            count_if(trim_cell(cell) != cell).alias("padded_cells"),
            F.max(length(cell)).alias("max_length"),
            hll_sketch_estimate(distinct_sketch(cell)).alias("distinct_values"),
        )
    )
    column_names = literal_rows(
        raw.sparkSession, [(name,) for name in cell_exprs], "column_name string"
    )
    return column_names.join(column_stats, "column_name", "left").fillna(0)


def _row_count() -> Column:
    return count("*").alias("row_count")
