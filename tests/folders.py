"""Write synthetic data folders for the tests."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from starmart.sources.tables import LOOKUP_SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    FILE_SCHEMAS,
    create_arrow_table,
    make_request,
    read_table,
    write_folder,
)


def write_synthetic_folders(root: Path, sample_path: str) -> dict[str, str]:
    """Write the folders under ``root``, and return their paths by name."""
    edge_case_tables = generate_edge_case_tables()
    datasets = {
        "awkward": edge_case_tables,
        "empty": {name: edge_case_tables[name] for name in LOOKUP_SCHEMAS},
        "scant": {
            "fact_requests": [
                make_request(1, status="annullata"),
                make_request(2, at="2025-12-24 10:00"),
            ],
            "dim_operators": [("OP1", "Z", "Care")],
        },
        "other_outcomes": _override_requests_from(
            sample_path,
            datetime(2025, 10, 1),
            status="in ritardo",
            amount=Decimal(1),
            duration_min=999,
        ),
        "other_customers": _override_requests_from(
            sample_path, datetime(2025, 10, 1), customer_id="CL0001"
        ),
        "other_operators": _override_requests_from(
            sample_path, datetime(2025, 12, 4), operator_id="OP0001"
        ),
    }
    paths = {
        name: write_folder(root / name, **tables) for name, tables in datasets.items()
    }
    return paths | {
        "reshuffled": _write_reordered_folder(root / "reshuffled", edge_case_tables)
    }


def _override_requests_from(
    sample_path: str, cutoff: datetime, **overrides
) -> dict[str, list[tuple]]:
    """Return the sample tables with rows reversed, overriding requests at or after ``cutoff``."""
    tables = {name: read_table(sample_path, name) for name in FILE_SCHEMAS}
    for row in tables["fact_requests"]:
        if row["requested_at"] >= cutoff:
            row.update(overrides)
    return {
        name: [tuple(row.values()) for row in rows[::-1]]
        for name, rows in tables.items()
    }


def _write_reordered_folder(path: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table in reverse row order, split round-robin across three Parquet files."""
    for name, rows in tables.items():
        table_dir = path / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(3):
            part_table = create_arrow_table(rows[::-1][part::3], FILE_SCHEMAS[name])
            pq.write_table(part_table, table_dir / f"{part}.parquet")
    return str(path)
