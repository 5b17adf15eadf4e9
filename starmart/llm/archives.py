"""Conversion of legacy ARC web archives to WARC, with payload deduplication.

An archives DataFrame has one row per file, with ``name`` and ``content`` columns. Crawlers rotate
files at about 100 MB, and each task processes one file at a time. Deduplication shuffles digests
rather than payloads.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    lower,
    octet_length,
    struct,
    substring_index,
    to_json,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.functions.sizes import MAX_BROADCAST_BYTES
from starmart.llm.archive_formats import Record, parse_arc_records, parse_warc_records
from starmart.sources.scratch import materialize, materialize_with_metric
from starmart.sources.storage import Location

# Maps output column names to the WARC header fields they are read from.
FIELD_COLUMNS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "truncated": "WARC-Truncated",
    "damage": "ARC-Damage",
}

_RECORD_SCHEMA = ", ".join(
    [
        *(f"{column} string" for column in ("name", *FIELD_COLUMNS, "http_headers")),
        "payload binary",
    ]
)
_BYTES_PER_BATCH = 4 * 1024**2
_BYTES_PER_ROW = 1024


def load_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in ``folder`` into an archives DataFrame."""
    files = spark.read.format("binaryFile").load(folder)
    return files.select(substring_index("path", "/", -1).alias("name"), "content")


def save_archives(archives: DataFrame, folder: str) -> int:
    """Write each archive to ``folder`` under its name and return the number of archives written.

    Each file is written atomically, and task retries are idempotent.

    Raises:
        FileExistsError: The directory is not empty.
    """
    location = Location(archives.sparkSession, folder)
    if location.names():
        raise FileExistsError(f"{folder} is not empty")
    # Arrow uses the s3 scheme instead of Hadoop's s3a, and takes local paths without a scheme.
    target_uri = re.sub("^file:", "", re.sub("^s3a:", "s3:", location.create_folder()))

    def write_archive(archive: dict) -> Iterator[dict]:
        if not archive["name"] or "/" in archive["name"]:
            raise ValueError("An archive needs a plain file name")
        fs, path = FileSystem.from_uri(target_uri)
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(archive["content"] or b"")
        fs.move(temp_path, f"{path}/{archive['name']}")
        yield {"name": archive["name"]}

    return _map_archives(
        archives.select("name", "content"), write_archive, "name string"
    ).count()


def read_warc(archives: DataFrame) -> DataFrame:
    """Parse WARC archives into one row per record.

    The output has the file's ``name``, the ``FIELD_COLUMNS``, ``http_headers`` and ``payload``.
    Null or empty content yields no rows. A corrupt file fails the job with an error naming it.
    """

    def read_records(archive: dict) -> Iterator[dict]:
        return (
            _record_to_row(archive, record)
            for record in parse_warc_records(archive["content"] or b"")
        )

    return _map_archives(
        archives.select("name", "content"), read_records, _RECORD_SCHEMA
    )


def convert_arc(
    archives: DataFrame, min_revisit_bytes: int = 1000, priority: Column | None = None
) -> DataFrame:
    """Convert each ARC archive (version 1 or 2) to a gzipped WARC archive, record by record.

    The filedesc record becomes ``warcinfo``, HTTP and DNS captures become ``response``, and all
    others become ``resource``. Conversion is lossless: incomplete records are marked as truncated,
    and corrupt byte ranges are kept as resources. Only corrupt gzip data fails the job, with an
    error naming the file.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one
    with the highest ``priority`` is kept and the rest become ``revisit`` records that refer to it.
    ``priority`` is an expression over the ``read_warc`` columns and by default prefers the earliest
    date. Ties go to the larger record ID.

    Output file names and record IDs are derived from each archive's name and content, so conversion
    is deterministic, duplicate rows produce identical files, and inputs with the same name do not
    collide. A null name defaults to ``archive``. Null or empty content produces no file.
    ``archives`` is scanned twice.
    """
    sources = archives.where(octet_length("content") > 0).select(
        coalesce("name", lit("archive")).alias("name"),
        "content",
        lower(F.hex(xxhash64("name", "content"))).alias("source"),
    )
    if priority is None:
        priority = -unix_seconds(col("date").cast("timestamp"))
    revisits = _plan_revisits(sources, min_revisit_bytes, priority)

    def convert_archive(archive: dict) -> Iterator[dict]:
        originals = {
            entry["record_id"]: entry["original"] for entry in archive["revisits"] or ()
        }
        gzip_members = []
        for record in parse_arc_records(archive["content"], archive["source"]):
            if original := originals.get(record.fields["WARC-Record-ID"]):
                record = record.as_revisit(**original)
            gzip_members.append(record.compressed())
        stem = re.sub(
            r"(\.arc)?(\.gz)?$", "", archive["name"].rpartition("/")[2], count=1
        )
        stem = re.sub(r"[^\w.]+", "-", stem).lstrip("._")
        yield {
            "name": f"{stem}-{archive['source']}.warc.gz",
            "content": b"".join(gzip_members),
        }

    sources_with_revisits = sources.join(revisits, "source", "left")
    return _map_archives(
        sources_with_revisits, convert_archive, "name string, content binary"
    )


def _plan_revisits(sources: DataFrame, min_bytes: int, priority: Column) -> DataFrame:
    """Collect each ``source``'s duplicate record IDs and their originals into ``revisits``."""

    def read_records(archive: dict) -> Iterator[dict]:
        for record in parse_arc_records(archive["content"], archive["source"]):
            yield _record_to_row(archive, record) | {"source": archive["source"]}

    record_ref = struct("record_id", "target_uri", "date")
    responses = materialize(
        _map_archives(sources, read_records, f"source string, {_RECORD_SCHEMA}")
        .where(
            (col("record_type") == "response") & (octet_length("payload") >= min_bytes)
        )
        .select(
            "source",
            "payload_digest",
            priority.alias("priority"),
            record_ref.alias("record"),
        ),
        "responses",
    )
    originals = (
        responses.groupBy("payload_digest")
        .agg(
            F.max(struct("priority", "record")).alias("best"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .select("payload_digest", col("best.record").alias("original"))
    )
    revisits, size_bytes = materialize_with_metric(
        responses.join(materialize(originals, "originals"), "payload_digest")
        .where("record.record_id != original.record_id")
        .groupBy("source")
        .agg(collect_set(struct("record.record_id", "original")).alias("revisits")),
        "revisits",
        F.sum(octet_length(to_json("revisits"))),
    )
    return broadcast(revisits) if size_bytes <= MAX_BROADCAST_BYTES else revisits


def _record_to_row(archive: dict, record: Record) -> dict:
    headers, payload = record.split_block()
    row = {column: record.fields.get(field) for column, field in FIELD_COLUMNS.items()}
    header_text = headers.decode("latin-1") or None
    return row | {
        "name": archive["name"],
        "http_headers": header_text,
        "payload": payload,
    }


def _map_archives(
    archives: DataFrame, map_fn: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``map_fn`` over the archives, emitting rows in size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def generate_batches(archive: dict) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in map_fn(archive):
            if batch_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, batch_bytes = [], 0
            rows.append(row)
            batch_bytes += _BYTES_PER_ROW + len(row.get("payload", b""))
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                (archive,) = batch.slice(row_index, 1).to_pylist()
                try:
                    yield from generate_batches(archive)
                except ValueError as error:
                    raise ValueError(f"{archive['name']}: {error}") from error

    return archives.mapInArrow(process_partition, schema)
