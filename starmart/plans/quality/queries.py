"""Entry points for running the data quality checks on a data folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.operators.frames import union_all
from starmart.plans.quality import exports, plausibility
from starmart.plans.quality.duplicates import duplicate_groups
from starmart.plans.quality.integrity import constraint_violations, date_key_violations
from starmart.schema import DIMENSIONS, EXPORTED_TABLES, REQUESTS, TableSpec
from starmart.sources.tables import DataFolder, RestoredTables


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four exports before cleaning."""
    return _check_each_export(DataFolder(spark, data_dir), exports.column_profile)


def invalid_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that cleaning drops for each invalid status."""
    return exports.invalid_statuses(DataFolder(spark, data_dir).export(REQUESTS))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys shared by multiple distinct rows of an export."""
    return _check_each_export(DataFolder(spark, data_dir), exports.duplicate_keys)


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in each required column of the cleaned exports."""
    return _check_each_export(DataFolder(spark, data_dir), exports.missing_values)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, supplier and operator ids in requests that are missing from the exports."""
    return exports.find_orphan_ids(DataFolder(spark, data_dir).exports())


def check_value_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported timestamps, amounts, durations and dates that cannot be parsed."""
    data = DataFolder(spark, data_dir)
    specs = (spec for spec in EXPORTED_TABLES if spec.formatted)
    return union_all(
        exports.find_unparseable_values(data.export(spec), spec) for spec in specs
    )


def check_warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key, not-null and foreign key violations in the five stored tables."""
    return constraint_violations(DataFolder(spark, data_dir))


def check_restored_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint and date key violations in the tables restored from a backup."""
    restored_tables = RestoredTables(DataFolder(spark, data_dir))
    return constraint_violations(restored_tables).unionByName(
        date_key_violations(restored_tables)
    )


def check_zone_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize requests by customer, operator and supplier zone, flagging whether they match."""
    return plausibility.zone_coherence(DataFolder(spark, data_dir))


def check_outcome_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored requests whose duration or amount is inconsistent with their status."""
    tables = map(
        DataFolder(spark, data_dir).table, ("requests", "operators", "service_types")
    )
    return plausibility.outcome_rule_violations(*tables)


def uncovered_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service zones with no supplier or no operator, and count the affected customers."""
    data = DataFolder(spark, data_dir)
    return plausibility.coverage_gaps(data, data.table("service_zones"))


def idle_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, suppliers and operators with no served requests."""
    data = DataFolder(spark, data_dir)
    return union_all(plausibility.find_inactive_rows(data, spec) for spec in DIMENSIONS)


def supplier_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group suppliers with near-duplicate names within each zone."""
    return duplicate_groups(DataFolder(spark, data_dir).table("suppliers"))


def _check_each_export(
    data: DataFolder, check: Callable[[DataFrame, TableSpec], DataFrame]
) -> DataFrame:
    return union_all(
        check(raw_df, spec).select(lit(spec.name).alias("table_name"), "*")
        for spec, raw_df in data.exports().items()
    )
