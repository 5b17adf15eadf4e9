"""Ad hoc SQL queries over the star schema."""

from pyspark.sql import DataFrame

from starmart.operators.star import get_star_table, build_analysis_view
from starmart.schema import ITALIAN_NAMES, REQUESTS, STAR_TABLES
from starmart.sources.tables import Tables


def get_sql_tables(tables: Tables) -> dict[str, DataFrame]:
    """Return the five tables, their Italian aliases and ``analysis_view``, keyed by SQL name."""
    sql_tables = {spec.name: get_star_table(tables, spec) for spec in STAR_TABLES}
    for spec in STAR_TABLES:
        italian_df = (
            sql_tables[spec.name].drop("month").withColumnsRenamed(ITALIAN_NAMES)
        )
        sql_tables[ITALIAN_NAMES[spec.name]] = italian_df
    return {**sql_tables, "analysis_view": build_analysis_view(tables)}


def run_sql(tables: Tables, statement: str, **parameters) -> DataFrame:
    """Run a Spark SQL query on the tables from ``get_sql_tables``, binding ``:name`` parameters.

    The tables are CTEs scoped to this statement, so they neither shadow nor replace the session's
    views outside it. Only read-only queries are supported; DDL and DML statements fail to parse.
    """
    sql_tables = get_sql_tables(tables)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in sql_tables)
    query = statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    spark = sql_tables[REQUESTS.name].sparkSession
    return spark.sql(f"WITH {ctes} (\n{query}\n)", parameters, **sql_tables)


def run_scalar_sql(tables: Tables, statement: str, **parameters) -> object:
    """Run a query and return its scalar result, or None if it returns no rows.

    Raises:
        ValueError: The query returns more than one row or column.
    """
    result = run_sql(tables, statement, **parameters)
    rows = result.take(2)
    if len(rows) > 1 or len(result.columns) > 1:
        raise ValueError("The query returns more than one value")
    return rows[0][0] if rows else None
