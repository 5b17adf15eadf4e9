"""Helpers for building small inputs and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from math import sqrt
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.schema import DIMENSIONS, EXPORTED_TABLES, REQUESTS
from starmart.sources.tables import LOOKUP_SCHEMAS

FILE_SCHEMAS = {
    **{f"raw_{spec.name}": spec.text_schema for spec in EXPORTED_TABLES},
    **{f"dim_{spec.name}": spec.schema for spec in DIMENSIONS},
    "fact_requests": REQUESTS.schema,
    "request_files": "file_name string, content string",
    **LOOKUP_SCHEMAS,
}


def parametrize_queries(
    *queries: Callable, on: Sequence[str] = ("medium", "awkward")
) -> pytest.MarkDecorator:
    """Parametrize a test by query and data folder; the ``result`` fixture holds the output."""
    cases = [
        pytest.param(query, name, id=f"{query.__name__}-{name}")
        for query in queries
        for name in on
    ]
    return pytest.mark.parametrize(("query", "folder"), cases, indirect=["folder"])


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_folder(path: Path, **tables: Iterable[Sequence]) -> str:
    """Write ``tables``, keyed by file name, as Parquet. Omitted tables are written empty."""
    path.mkdir(exist_ok=True)
    for name, schema in FILE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), path / f"{name}.parquet"
        )
    return str(path)


def read_table(folder: str, name: str) -> list[dict]:
    """Read a Parquet table from a data folder without Spark."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_in_duckdb(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in FILE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(result: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Collect rows as an unordered multiset, rounding floats to ten significant digits."""
    rows = (
        collect_tuples(result) if isinstance(result, (DataFrame, pa.Table)) else result
    )
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``collect``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def make_request(
    number: int,
    customer: str = "CL1",
    supplier: str = "FR1",
    operator: str = "OP1",
    at: str = "2025-05-05 10:00",
    amount: str | None = "10",
    minutes: int | None = 30,
    status: str = "completata",
) -> tuple:
    """Build a typed request row."""
    decimal_amount = None if amount is None else Decimal(amount)
    requested_at = datetime.fromisoformat(at)
    return (
        f"RQ{number}",
        customer,
        supplier,
        operator,
        requested_at,
        decimal_amount,
        minutes,
        status,
    )


def exported(row: Sequence) -> tuple:
    """Serialize a typed row to the strings a well-formed export would contain."""
    values = (
        v.isoformat(" ", "minutes") if isinstance(v, datetime) else v for v in row
    )
    return tuple(None if value is None else str(value) for value in values)


def assert_plausible(observed: Iterable, expected: Mapping) -> None:
    """Assert that counts are within sampling error of ``expected``, with no unexpected values."""
    counts = Counter(observed)
    assert set(counts) <= {value for value, mean in expected.items() if mean > 0}
    for value, mean in expected.items():
        assert abs(counts[value] - mean) <= 5 * sqrt(mean) + 3, (
            value,
            counts[value],
            mean,
        )
