"""CSV exports: UTF-8, a header in every file, doubled quotes, and an empty field for null."""

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from starmart.functions.formats import format_value
from starmart.schema import EXPORTED_TABLES, ITALIAN_NAMES, TableSpec
from starmart.session import run_concurrently
from starmart.sources.csv_reader import CsvTable, read_csv, scan_csv
from starmart.sources.storage import Location

log = logging.getLogger(__name__)

# Downstream readers may be unable to split a file, so keep each one small enough for one task.
RECORDS_PER_FILE = 1_000_000
# The file that tells downstream readers which subfolder holds the current export.
POINTER_FILE = "_CURRENT"

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_VERSION_PREFIX = "edition-"
_COMPLETE_MARKER = "_COMPLETE"


def to_text(rows: DataFrame) -> DataFrame:
    """Convert every column to a string in the export format."""
    return rows.select(
        *(format_value(col(name), dtype).alias(name) for name, dtype in rows.dtypes)
    )


def write_csv(rows: DataFrame, path: str, columns: Sequence[str] | None = None) -> int:
    """Write ``columns`` (all by default) to a new folder of CSV files and return the row count."""
    observation = Observation()
    text_df = to_text(rows.select(*(columns or rows.columns)))
    observed_df = text_df.observe(observation, count("*").alias("rows"))
    observed_df.write.options(
        emptyValue="", maxRecordsPerFile=RECORDS_PER_FILE, **_DIALECT
    ).csv(path)
    return observation.get["rows"]


def resolve_columns(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Select a table's columns from an export by their English or Italian names.

    Missing optional columns are filled with their defaults. Extra columns are ignored.

    Raises:
        ValueError: A required column is missing.
    """
    columns = []
    for name in spec.columns:
        matches = [
            header for header in (name, ITALIAN_NAMES[name]) if header in rows.columns
        ]
        if not matches and name not in spec.defaults:
            raise ValueError(f"The {spec.name} export lacks the column {name!r}")
        columns.append(
            (col(matches[0]) if matches else lit(spec.defaults[name])).alias(name)
        )
    return rows.select(*columns)


class CsvExport(Mapping[TableSpec, DataFrame]):
    """The well-formed rows of an export's four tables, each scanned lazily on first access."""

    def __init__(
        self, spark: SparkSession, folder: str, null_tokens: Collection[str] = ()
    ):
        self.spark = spark
        self._folder = folder
        self._null_tokens = null_tokens
        self._scanned: dict[TableSpec, CsvTable] = {}

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        return resolve_columns(self.scanned(spec).rows, spec)

    def __iter__(self) -> Iterator[TableSpec]:
        return iter(EXPORTED_TABLES)

    def __len__(self) -> int:
        return len(EXPORTED_TABLES)

    def scanned(self, spec: TableSpec) -> CsvTable:
        """Return a table's memoized scan result, including its malformed records."""
        if spec not in self._scanned:
            path = _table_path(self.spark, self._folder, spec.name)
            self._scanned[spec] = scan_csv(self.spark, path, self._null_tokens)
        return self._scanned[spec]


@dataclass(frozen=True)
class ExportVersion:
    """A single export version: its folder and the number of ``records`` written per table."""

    path: str
    records: dict[str, int]


@dataclass(frozen=True)
class ExportFolder:
    """A folder with one ``<table>.csv`` per table, each a file or a folder of part files.

    Each ``write`` creates a full new version in an ``edition-<n>`` subfolder, commits it with a
    completion marker, then records its name in ``POINTER_FILE``. Readers therefore never see a
    partial export or a mix of versions, and old versions are retained. An unversioned folder, as
    delivered by external systems, is read directly. A folder with both versions and unversioned
    files is rejected, since one would shadow the other.

    Attributes:
        null_tokens: Field values to read as null, in addition to the empty string.
    """

    spark: SparkSession
    path: str
    null_tokens: Collection[str] = ()

    def write(self, tables: Mapping[str, DataFrame]) -> ExportVersion:
        """Write ``tables`` as a new export version and make it current.

        Raises:
            ValueError: The folder contains unversioned CSV files.
        """
        self._refuse_delivered_files()
        version_name = _version_folder_name(max(self._editions(), default=0) + 1)
        path = f"{self.path}/{version_name}"
        jobs = [
            partial(write_csv, rows, f"{path}/{table}.csv")
            for table, rows in tables.items()
        ]
        row_counts = dict(zip(tables, run_concurrently(self.spark, jobs)))
        Location(self.spark, f"{path}/{_COMPLETE_MARKER}").create_text("")
        Location(self.spark, f"{self.path}/{POINTER_FILE}").write_text(version_name)
        log.info("Exported %s records to %s", row_counts, path)
        return ExportVersion(path, row_counts)

    def current(self) -> str:
        """Return the path of the latest complete version, or the root folder if there is none.

        Raises:
            ValueError: The folder contains both a complete version and unversioned CSV files.
        """
        for version in sorted(self._editions(), reverse=True):
            version_path = f"{self.path}/{_version_folder_name(version)}"
            if Location(self.spark, f"{version_path}/{_COMPLETE_MARKER}").exists():
                self._refuse_delivered_files()
                return version_path
        return self.path

    def read(self, name: str) -> DataFrame:
        """Read a table of the current export using its header, raising on malformed records."""
        return read_csv(
            self.spark, _table_path(self.spark, self.current(), name), self.null_tokens
        )

    def export(self, spec: TableSpec) -> DataFrame:
        """Read a table with ``read`` and resolve its columns against ``spec``."""
        return resolve_columns(self.read(spec.name), spec)

    def exports(self) -> CsvExport:
        """Return all four tables from one version, for loads that quarantine malformed records."""
        return CsvExport(self.spark, self.current(), self.null_tokens)

    def _editions(self) -> list[int]:
        names = Location(self.spark, self.path).names()
        suffixes = [name.partition(_VERSION_PREFIX)[2] for name in names]
        return [int(suffix) for suffix in suffixes if suffix.isdecimal()]

    def _refuse_delivered_files(self) -> None:
        if unversioned := Location(self.spark, self.path).matches("*.csv"):
            raise ValueError(
                f"{self.path} cannot hold both editions and the files {unversioned}"
            )


def _version_folder_name(version: int) -> str:
    return f"{_VERSION_PREFIX}{version:06d}"


def _table_path(spark: SparkSession, folder: str, name: str) -> str:
    for stem in (name, ITALIAN_NAMES.get(name, name)):
        if Location(spark, f"{folder}/{stem}.csv").exists():
            return f"{folder}/{stem}.csv"
    raise FileNotFoundError(f"{folder}/{name}.csv")
