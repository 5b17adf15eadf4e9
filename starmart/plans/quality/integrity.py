"""Integrity constraint checks for the stored star schema.

A full load enforces these constraints, but incremental loads and external writers do not.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from starmart.functions.dates import date_key, request_day
from starmart.operators.frames import literal_rows, stack, union_all
from starmart.operators.star import get_star_table
from starmart.operators.validation import find_duplicate_keys, find_orphan_keys
from starmart.schema import CALENDAR, REQUESTS, STAR_TABLES, TableSpec
from starmart.sources.tables import Tables


def constraint_violations(tables: Tables) -> DataFrame:
    """Count ``violating_rows`` for every ``primary_key``, ``not_null`` and ``foreign_key`` rule."""
    star_tables = {spec: get_star_table(tables, spec) for spec in STAR_TABLES}
    parents = {spec: star_tables[spec] for spec in (*REQUESTS.parents, CALENDAR)}
    orphan_keys = find_orphan_keys(star_tables[REQUESTS], parents)
    violations = [
        _sum_violations(
            REQUESTS, "foreign_key", [spec.key for spec in parents], orphan_keys
        )
    ]

    for spec, df in star_tables.items():
        duplicate_keys = find_duplicate_keys(df, spec.key).withColumn(
            "column_name", lit(spec.key)
        )
        null_counts = {
            name: [count_if(isnull(name)).alias("row_count")] for name in spec.required
        }
        violations += [
            _sum_violations(spec, "primary_key", [spec.key], duplicate_keys),
            _sum_violations(
                spec,
                "not_null",
                spec.required,
                df.select(stack("column_name", null_counts)),
            ),
        ]
    return union_all(violations)


def date_key_violations(tables: Tables) -> DataFrame:
    """Count requests whose stored ``date_key`` does not match the request date.

    The result is one row with the same schema as ``constraint_violations``.
    """
    mismatch_count = count_if(col("date_key") != date_key(request_day())).alias(
        "row_count"
    )
    violations = get_star_table(tables, REQUESTS).agg(
        lit("date_key").alias("column_name"), mismatch_count
    )
    return _sum_violations(REQUESTS, "derived", ["date_key"], violations)


def _sum_violations(
    spec: TableSpec, rule: str, columns: list[str], violations: DataFrame
) -> DataFrame:
    """Sum ``row_count`` by ``column_name``, reporting 0 for columns with no violations."""
    zero_rows = [(name, 0) for name in columns]
    default_counts = literal_rows(
        violations.sparkSession, zero_rows, "column_name string, row_count bigint"
    )
    return (
        default_counts.union(violations.select(*default_counts.columns))
        .groupBy(
            lit(spec.name).alias("table_name"), lit(rule).alias("rule"), "column_name"
        )
        .agg(F.sum("row_count").alias("violating_rows"))
    )
