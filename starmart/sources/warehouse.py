"""Parquet tables with atomic multi-table commits.

Parquet has no transactions, so data files are immutable. A job writes new folders and then
publishes a *release*, a small JSON manifest that lists the folders of every table::

    <location>/requests/written_in=7/attempt=<id>/month=2026-01/part-....parquet
    <location>/_releases/00000007.json

An interrupted job publishes nothing and is safe to rerun. Readers get snapshot isolation: they keep
the release they opened while the next is written. Nothing is deleted, so earlier releases stay
readable. A warehouse supports only one writer at a time.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.session import default_settings
from starmart.sources.storage import Location

# Once a partition has this many folders in a tier, they are compacted into one in the next tier.
FOLDERS_PER_TIER = 8

# A task writes up to this many partitions concurrently before falling back to a sort-based write.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class StoredTable:
    """A table's entry in a release manifest.

    Attributes:
        folders: Data folders relative to the table root, oldest first.
        tiers: For each folder from ``Draft.merge_appends``, how many times its rows were compacted.
    """

    schema: dict
    partition_by: str | None
    folders: list[str]
    tiers: dict[str, int] = field(default_factory=dict)

    def partition_of(self, folder: str) -> str:
        return unquote(folder.rpartition("=")[2]) if self.partition_by else ""


@dataclass(frozen=True)
class Warehouse:
    """A set of tables whose data and metadata are stored entirely under one location."""

    spark: SparkSession
    location: str

    def current(self) -> "Release":
        """Return the latest release, or an empty release 0 if none has been published."""
        # Release numbers are contiguous, so exponential search finds the latest in a few probes.
        latest, step = 0, 1
        while step:
            if self._release_file(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return self.release(latest) if latest else Release(self, 0, {}, {})

    def release(self, number: int) -> "Release":
        """Load the release with the given ``number`` from its manifest."""
        manifest = json.loads(self._release_file(number).read_text())
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Release(self, number, tables, manifest["notes"])

    def draft(self) -> "Draft":
        """Start a draft of the next release, based on the current one."""
        base = self.current()
        return Draft(self, base.number + 1, base.tables, base.notes)

    def superseded_folders(self, keep: int = 1) -> list[str]:
        """List folders used only by releases before the last ``keep``, for retention cleanup."""
        if keep < 1:
            raise ValueError("The current release must be kept")
        numbers = range(1, self.current().number + 1)
        superseded = self._folders_of(numbers[:-keep]) - self._folders_of(
            numbers[-keep:]
        )
        return sorted(f"{self.location}/{folder}" for folder in superseded)

    def unpublished_folders(self) -> list[str]:
        """List orphan folders that no release references, such as an interrupted job's output.

        This includes a running job's uncommitted output, so delete them only when no job is active.
        """
        published = self._folders_of(range(1, self.current().number + 1))
        published_attempts = {"/".join(folder.split("/")[:3]) for folder in published}
        orphans = []
        for attempt in Location(self.spark, self.location).matches(
            "*/written_in=*/attempt=*"
        ):
            path = f"{self.location}/{attempt}"
            if attempt in published_attempts:
                partitions = Location(self.spark, path).matches("*=*")
                orphans += [
                    f"{path}/{p}"
                    for p in partitions
                    if f"{attempt}/{p}" not in published
                ]
            else:
                orphans.append(path)
        return orphans

    def _folders_of(self, numbers: Iterable[int]) -> set[str]:
        return {
            f"{name}/{folder}"
            for release in map(self.release, numbers)
            for name, entry in release.tables.items()
            for folder in entry.folders
        }

    def _release_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.location}/_releases/{number:08d}.json")


@dataclass
class Release:
    """A consistent snapshot of all tables, with job metadata in ``notes``."""

    warehouse: Warehouse
    number: int
    tables: dict[str, StoredTable]
    notes: dict

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def table(self, name: str) -> DataFrame:
        """Read a table as a single scan that supports partition pruning."""
        return self.table_with_origin(name).drop("written_in")

    def table_with_origin(self, name: str) -> DataFrame:
        """Read a table with ``written_in``, the release that wrote each row (also prunable)."""
        if name not in self.tables:
            raise KeyError(
                f"No table {name!r} in the warehouse at {self.warehouse.location}"
            )
        return self._read(name, self.tables[name].folders)

    def added_since(self, name: str, earlier: StoredTable) -> DataFrame:
        """Read the rows in folders added to a table since its ``earlier`` manifest entry."""
        new_folders = set(self.tables[name].folders) - set(earlier.folders)
        return self._read(name, sorted(new_folders)).drop("written_in")

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        root = f"{self.warehouse.location}/{name}"
        schema = StructType.fromJson(self.tables[name].schema).add("written_in", "long")
        reader = self.spark.read.schema(schema)
        if folders:
            reader = reader.option("basePath", root)
        return reader.parquet(*(f"{root}/{folder}" for folder in folders)).select(
            *schema.names
        )


class Draft(Release):
    """An uncommitted release. Changes are visible only to the writing job until ``publish``.

    Write methods return the number of rows written. By default, rows are rebalanced by partition
    column to avoid small files. ``gather=False`` skips that shuffle, which suits rows read directly
    from a scan, where the tasks are already few and large.
    """

    def drop(self, name: str) -> None:
        """Drop a table from the draft if it exists."""
        self.tables.pop(name, None)

    def drop_all(self) -> None:
        """Drop all tables and job metadata from the draft."""
        self.tables, self.notes = {}, {}

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        *,
        gather: bool = True,
    ) -> int:
        """Create or overwrite a table with ``rows``."""
        return self._write(name, rows, partition_by, kept=[], gather=gather)

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        *,
        gather: bool = True,
    ) -> int:
        """Append rows by column name, creating the table with ``partition_by`` if it is missing."""
        if name not in self.tables:
            return self.replace(name, rows, partition_by, gather=gather)
        return self.replace_partitions(name, rows, values=(), gather=gather)

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        values: Collection[str],
        *,
        gather: bool = True,
    ) -> int:
        """Overwrite the partitions in ``values`` with ``rows``, dropping any left empty."""
        entry = self.tables.get(name)
        if entry is None:
            return self.replace(name, rows)
        schema = StructType.fromJson(entry.schema)
        if dict(rows.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"Table {name!r} takes {schema.simpleString()}, not {rows.dtypes}"
            )
        kept = [
            path for path in entry.folders if entry.partition_of(path) not in values
        ]
        aligned_df = rows.select(*schema.names)
        return self._write(name, aligned_df, entry.partition_by, kept, gather=gather)

    def compact(self, name: str) -> int:
        """Rewrite a table to compact the small files left by repeated appends."""
        return self.replace(name, self.table(name), self.tables[name].partition_by)

    def merge_appends(
        self, name: str, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Run tiered compaction on a table. Call after every append to keep its folder count low.

        Each partition's newest folders are compacted tier by tier, so both its folder count and
        write amplification grow only logarithmically with the number of appends.

        Args:
            combine: Reduces the rows being compacted. Its input includes ``written_in``.
        """
        for tier in count():
            entry, partitions = self.tables[name], defaultdict(list)
            for folder in entry.folders:
                if entry.tiers.get(folder, 0) == tier:
                    partitions[entry.partition_of(folder)].append(folder)
            to_compact = {
                f
                for group in partitions.values()
                if len(group) >= FOLDERS_PER_TIER
                for f in group
            }
            if not to_compact:
                return
            columns = StructType.fromJson(entry.schema).names
            compacted_df = combine(self._read(name, sorted(to_compact))).select(
                *columns
            )
            kept = [folder for folder in entry.folders if folder not in to_compact]
            self._write(name, compacted_df, entry.partition_by, kept, tier + 1)

    def publish(self, **notes) -> Release:
        """Commit all changes atomically as a new release.

        Raises:
            FileExistsError: Another job has published since this draft was started.
        """
        tables = {name: asdict(entry) for name, entry in self.tables.items()}
        notes = {**self.notes, **notes}
        manifest_json = json.dumps({"tables": tables, "notes": notes})
        self.warehouse._release_file(self.number).create_text(manifest_json)
        return Release(self.warehouse, self.number, dict(self.tables), notes)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None,
        kept: list[str],
        tier: int = 0,
        gather: bool = True,
    ) -> int:
        folder = f"written_in={self.number}/attempt={uuid.uuid4()}"
        path = f"{self.warehouse.location}/{name}/{folder}"
        if partition_by and gather:
            # Rebalancing avoids small files and splits a skewed partition across tasks.
            rows = rows.hint("rebalance", partition_by)
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        with default_settings(rows.sparkSession, {} if gather else UNSORTED_WRITES):
            observed_df.write.parquet(path, partitionBy=partition_by)

        added = [folder]
        if partition_by:
            names = Location(self.spark, path).names()
            added = [
                f"{folder}/{part}"
                for part in names
                if part.startswith(f"{partition_by}=")
            ]
        previous_tiers = self.tables[name].tiers if kept else {}
        tiers = {path: previous_tiers[path] for path in kept if path in previous_tiers}
        tiers |= dict.fromkeys(added if tier else (), tier)
        self.tables[name] = StoredTable(
            rows.schema.jsonValue(), partition_by, kept + added, tiers
        )
        return observation.get["rows"]
