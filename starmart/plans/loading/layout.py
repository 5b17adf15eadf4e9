"""Table naming and storage layout for the star schema in a warehouse."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from starmart.operators.frames import literal_rows
from starmart.operators.star import get_star_table, with_date_columns
from starmart.schema import REQUESTS, STAR_TABLES, TableSpec
from starmart.session import run_concurrently
from starmart.sources.tables import Tables
from starmart.sources.warehouse import Draft, Release, Warehouse

log = logging.getLogger(__name__)


def quarantine_table_name(table_name: str) -> str:
    """Return the name of the table that holds rows rejected while loading ``table_name``."""
    return f"quarantine_{table_name}"


def malformed_table_name(table_name: str) -> str:
    """Return the name of the table that holds unparseable CSV records for ``table_name``."""
    return f"malformed_{table_name}"


def changes_table_name(table_name: str) -> str:
    """Return the name of the table that lists the keys inserted or updated by the last merge."""
    return f"changes_{table_name}"


def write_table(draft: Draft, spec: TableSpec, rows: DataFrame) -> int:
    """Overwrite a star schema table with ``rows``, cast to its declared schema.

    The fact table also stores ``date_key`` and is partitioned by ``month``.
    """
    typed_df = rows.select(
        *(rows[name].cast(dtype) for name, dtype in spec.types.items())
    )
    if spec is REQUESTS:
        row_count = draft.replace(
            spec.name, with_date_columns(typed_df), "month", gather=False
        )
    else:
        row_count = draft.replace(spec.name, typed_df)
    log.info("Wrote %d rows to %s", row_count, spec.name)
    return row_count


def create_star_schema(draft: Draft) -> None:
    """Create any missing star schema tables as empty tables."""
    for spec in STAR_TABLES:
        if spec.name not in draft:
            write_table(draft, spec, literal_rows(draft.spark, [], spec.schema))


def adopt(
    warehouse: Warehouse, source: Tables, specs: Iterable[TableSpec] = STAR_TABLES
) -> Release:
    """Import tables that are already typed and valid, such as those from a previous warehouse."""
    draft = warehouse.draft()
    jobs = [
        partial(write_table, draft, spec, get_star_table(source, spec))
        for spec in specs
    ]
    run_concurrently(warehouse.spark, jobs)
    return draft.publish()
