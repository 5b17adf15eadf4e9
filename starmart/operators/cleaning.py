"""Clean a raw text export into typed, deduplicated rows.

The steps run in a fixed order: trim, lowercase the status, drop empty rows and rows without a valid
status, parse the formatted columns, and remove exact duplicates. Rows are never deduplicated by
key: rows that share an id but differ in a value are all kept, so that validation can reject them.
All steps except ``tally`` also support streaming DataFrames.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from starmart.functions.formats import PARSERS
from starmart.functions.text import lower_case, trim_cell
from starmart.operators.partitions import estimate_num_partitions
from starmart.schema import STATUSES, TableSpec

# Roughly the Parquet size of half a million requests.
TALLIED_BYTES_PER_TASK = 8 * 1024**2
# Fraction of a large export that is sampled to detect heavily duplicated rows.
SAMPLED_SHARE = 0.001


def unparsed_column_name(column: str) -> str:
    """Return the name of the column that holds the raw text when ``column`` fails to parse."""
    return f"unreadable_{column}"


def trim_cells(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Trim surrounding whitespace in the columns of ``spec``. Other columns pass through."""
    return raw.withColumns({name: trim_cell(col(name)) for name in spec.columns})


def normalize(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Trim the values and lowercase the status column, if the table has one."""
    trimmed = trim_cells(raw, spec)
    if "status" in spec.types:
        return trimmed.withColumn("status", lower_case(col("status")))
    return trimmed


def parse_values(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse the formatted columns into their declared types.

    An unparseable value becomes null, and its raw text is kept in a separate column. This
    distinguishes it from a missing value and keeps rows with different unparseable values distinct.
    """
    raw_cols = {name: unparsed_column_name(name) for name in spec.formatted}
    parsed = {name: PARSERS[spec.types[name]](col(name)) for name in raw_cols}
    typed = rows.withColumns(
        {**parsed, **{raw_col: col(name) for name, raw_col in raw_cols.items()}}
    )
    return typed.withColumns(
        {
            raw_col: when(isnull(name), col(raw_col))
            for name, raw_col in raw_cols.items()
        }
    )


def standardize(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Normalize and parse an export without dropping any rows."""
    return parse_values(normalize(raw, spec), spec)


def has_valid_status() -> Column:
    """Return whether a normalized request has a known status. Never null."""
    return coalesce(col("status").isin(*STATUSES), lit(False))


def passes_cleaning(spec: TableSpec) -> Column:
    """Return the cleaning filter: requests need a valid status, other rows at least one value."""
    if "status" in spec.types:
        return has_valid_status()
    return ~reduce(operator.and_, (is_missing(spec, name) for name in spec.columns))


def is_missing(spec: TableSpec, column: str) -> Column:
    """Return whether the source value was empty. Unparseable values do not count as missing."""
    if column in spec.formatted:
        return isnull(column) & isnull(unparsed_column_name(column))
    return isnull(column)


def is_parseable(spec: TableSpec) -> Column:
    """Return whether a row has no parse failures."""
    parse_checks = (isnull(unparsed_column_name(name)) for name in spec.formatted)
    return reduce(operator.and_, parse_checks, lit(True))


def parse(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the typed rows that pass the cleaning filter, without deduplicating them."""
    return standardize(raw, spec).filter(passes_cleaning(spec))


def clean(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse and deduplicate an export. Map-side aggregation handles any number of duplicates."""
    return parse(raw, spec).dropDuplicates()


def tally(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the ``copies`` of each distinct typed row, including rows that cleaning would drop.

    Map-side aggregation requires a task to hold every distinct row of its input split. A large
    export is therefore first repartitioned into fixed-size partitions, unless the duplicates of a
    single row would skew a partition.
    """
    typed = standardize(raw, spec)
    num_partitions = estimate_num_partitions(raw, bytes_per_task=TALLIED_BYTES_PER_TASK)
    is_large = num_partitions > raw.sparkSession.sparkContext.defaultParallelism
    if is_large and _estimate_duplicate_skew(raw, spec) * num_partitions <= 1:
        typed = typed.repartition(num_partitions, *typed.columns)
    return typed.groupBy(*typed.columns).agg(count("*").alias("copies"))


def _estimate_duplicate_skew(raw: DataFrame, spec: TableSpec) -> float:
    """Estimate the fraction of rows that are duplicates of the most frequent row."""
    sample = standardize(raw.sample(SAMPLED_SHARE, seed=0), spec)
    counts = sample.groupBy(*sample.columns).count()
    return counts.agg((F.max("count") - 1) / F.sum("count")).first()[0] or 0.0
