"""Cross-check queries against their reference SQL on typical, edge-case and empty tables."""

from configparser import ConfigParser
from pathlib import Path

from starmart.catalog import QUERIES
from starmart.crosscheck import SQL_FILES, statement
from tests.support import (
    create_arrow_table,
    collect_multiset,
    run_in_duckdb,
    parametrize_queries,
)

QUERIES_WITH_SQL = [query for name, query in QUERIES.items() if name in SQL_FILES]
QUERIES_WITHOUT_SQL = [
    query for name, query in QUERIES.items() if name not in SQL_FILES
]
ALWAYS_PRESENT_ROWS = {
    "profile_raw_columns": 18,
    "generate_dataset": 4,
    "check_warehouse_integrity": 32,
    "check_restored_warehouse": 33,
}
QUERY_CONTRACTS = ConfigParser()
QUERY_CONTRACTS.read(Path(__file__).with_name("result_columns.ini"))


@parametrize_queries(*QUERIES.values(), on=["empty"])
def test_query_schema_matches_contract(query, result):
    expected = create_arrow_table([], QUERY_CONTRACTS["columns"][query.__name__]).schema
    assert (result.schema.names, result.schema.types) == (
        expected.names,
        expected.types,
    )


@parametrize_queries(*QUERIES_WITH_SQL, on=["small", "awkward", "empty"])
def test_query_matches_reference_sql(query, folder, result):
    expected = run_in_duckdb(folder, statement(query.__name__))
    assert result.column_names == expected.column_names
    assert collect_multiset(result) == collect_multiset(expected)


@parametrize_queries(*QUERIES_WITHOUT_SQL, on=["empty"])
def test_queries_without_reference_sql_accept_empty_tables(query, result):
    assert result.num_rows == ALWAYS_PRESENT_ROWS.get(query.__name__, 0)
