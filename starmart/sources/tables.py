"""Readers for the data mart's inputs, stored as a folder of Parquet tables."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starmart.schema import DIMENSIONS, EXPORTED_TABLES, REQUESTS, TableSpec
from starmart.sources.storage import Location

LOOKUP_SCHEMAS = {
    "service_zones": "zone string",
    "service_types": (
        "service_category string, min_minutes int, max_minutes int,"
        " preferred_supplies array<string>"
    ),
    "name_words": "word string, kind string, supply_category string",
}

# Maps each table in a data folder to its file stem and schema.
_FILES = {
    **{spec.name: (f"dim_{spec.name}", spec.schema) for spec in DIMENSIONS},
    REQUESTS.name: ("fact_requests", REQUESTS.schema),
    "request_files": ("request_files", "file_name string, content string"),
    **{name: (name, schema) for name, schema in LOOKUP_SCHEMAS.items()},
}


class Tables(Protocol):
    """A snapshot of the star schema: a warehouse release or a data folder."""

    def __contains__(self, name: str) -> bool: ...

    def table(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class DataFolder:
    """A folder with one Parquet file or dataset per table.

    Typed tables are ``dim_<name>.parquet`` and ``fact_requests.parquet``, text exports are
    ``raw_<name>.parquet``, and lookup tables are ``<name>.parquet``. Schemas are explicit, so
    opening a table does not trigger a schema inference job.
    """

    spark: SparkSession
    path: str

    def __contains__(self, name: str) -> bool:
        return name in _FILES

    def table(self, name: str) -> DataFrame:
        """Read a typed table or lookup table."""
        return self._read(*_FILES[name])

    def export(self, spec: TableSpec) -> DataFrame:
        """Read a table's raw text export."""
        return self._read(f"raw_{spec.name}", spec.text_schema)

    def exports(self) -> dict[TableSpec, DataFrame]:
        """Read all four raw text exports."""
        return {spec: self.export(spec) for spec in EXPORTED_TABLES}

    def path_of(self, stem: str) -> str:
        """Return the path of the Parquet file or dataset with the given stem."""
        return f"{self.path}/{stem}.parquet"

    def _read(self, stem: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path_of(stem))


@dataclass(frozen=True)
class RestoredTables:
    """The star schema after a restore, preferring ``restored_<name>.parquet`` where it exists."""

    data: DataFolder

    def __contains__(self, name: str) -> bool:
        return self._is_restored(name) or name in self.data

    def table(self, name: str) -> DataFrame:
        if self._is_restored(name):
            return self.data.spark.read.parquet(self.data.path_of(f"restored_{name}"))
        return self.data.table(name)

    def _is_restored(self, name: str) -> bool:
        return Location(self.data.spark, self.data.path_of(f"restored_{name}")).exists()
