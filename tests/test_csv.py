"""Test CSV exports and deliveries against Python's csv module. All data is synthetic."""

import csv
import io
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from starmart.crosscheck import statement
from starmart.plans.loading.queries import read_request_files, stage_files_with_defaults
from starmart.plans.loading.staging import stage_delivery
from starmart.schema import REQUESTS
from starmart.sources.csv_files import (
    POINTER_FILE,
    ExportFolder,
    resolve_columns,
    write_csv,
)
from starmart.sources.csv_reader import read_csv
from starmart.sources.deliveries import read_whole_files
from tests.support import (
    collect_multiset,
    create_dataframe,
    run_in_duckdb,
    parametrize_queries,
    read_table,
    write_folder,
)

CELL_FRAGMENTS = [
    "a",
    "NA",
    '"',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "#",
    "\0",
    "é",
    "😀",
    "\x85",
]
BOM = "\N{BYTE ORDER MARK}"
HEADER = ",".join(REQUESTS.columns)


def generate_cell(rng: random.Random) -> str:
    return "".join(rng.choices(CELL_FRAGMENTS, k=rng.randint(0, 4)))


def parse_records(content: str, defaults: bool = False) -> list[tuple]:
    rows = [
        row for row in csv.reader(io.StringIO(content.removeprefix(BOM), "")) if row
    ]
    fill_values = {
        name: value
        for name, value in REQUESTS.defaults.items()
        if defaults and name not in rows[0]
    }
    records = (dict(zip(rows[0], row)) | fill_values for row in rows[1:])
    return [
        tuple(record.get(name) or None for name in REQUESTS.columns)
        for record in records
    ]


def expected_records(folder: str) -> list[tuple]:
    files = read_table(folder, "request_files")
    return [
        (file["file_name"], *row)
        for file in files
        for row in parse_records(file["content"])
    ]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(0)
    rows = [tuple(generate_cell(rng) or None for _ in range(3)) for _ in range(2_000)]
    df = create_dataframe(
        spark, [(*row, 1) for row in rows], "b string, a string, c string, extra int"
    )
    assert write_csv(df.repartition(3), str(tmp_path / "out"), ["b", "a", "c"]) == len(
        rows
    )
    assert collect_multiset(read_csv(spark, str(tmp_path / "out"))) == collect_multiset(
        rows
    )

    python_rows = []
    for path in (tmp_path / "out").glob("*.csv"):
        header, *records = csv.reader(io.StringIO(path.read_bytes().decode(), ""))
        assert header == ["b", "a", "c"]
        python_rows += [tuple(cell or None for cell in record) for record in records]
    assert collect_multiset(python_rows) == collect_multiset(rows)


def test_export_is_replaced_atomically_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    export = ExportFolder(spark, str(tmp_path))
    export.write({"first": spark.range(3), "second": spark.range(1)})
    version = export.write({"first": spark.range(7, 8)})
    assert version.records == {"first": 1}
    with pytest.raises(Exception, match="stopped"):
        export.write(
            {"first": spark.range(1).selectExpr("raise_error('stopped') AS id")}
        )

    assert collect_multiset(export.read("first")) == collect_multiset([("7",)])
    with pytest.raises(FileNotFoundError):
        export.read("second")
    assert (tmp_path / "notes.txt").exists()

    current_dir = tmp_path / (tmp_path / POINTER_FILE).read_text()
    files = (path.read_text().splitlines() for path in current_dir.glob("*.csv/*.csv"))
    assert str(current_dir) == version.path
    assert [row for lines in files for row in csv.DictReader(lines)] == [{"id": "7"}]


def test_mixing_delivered_files_and_versioned_exports_raises(spark, tmp_path):
    export = ExportFolder(spark, str(tmp_path))
    export.write({"customers": spark.range(3)})
    (tmp_path / "customers.csv").write_text("id\n9\n")
    for operation in (
        export.exports,
        lambda: export.write({"customers": spark.range(1)}),
    ):
        with pytest.raises(ValueError, match="both editions and the files"):
            operation()


def test_defaults_fill_missing_columns_but_not_null_values(spark):
    columns = [name for name in REQUESTS.columns if name != "amount"]
    row = ("RQ1", "CL1", "FR1", "OP1", "2026-01-05 08:15", None, "completata")
    export_df = create_dataframe(
        spark, [row], ", ".join(f"{name} string" for name in columns)
    )
    resolved_df = resolve_columns(export_df, REQUESTS).select("amount", "duration_min")
    assert collect_multiset(resolved_df) == collect_multiset([("0", None)])
    with pytest.raises(ValueError, match="lacks the column 'status'"):
        resolve_columns(export_df.drop("status"), REQUESTS)


def test_each_delivered_file_is_parsed_with_its_own_header(spark, tmp_path):
    rng, files = random.Random(0), []
    for i in range(150):
        header = rng.sample(
            [*REQUESTS.columns, "note", "Amount", "a,b"], rng.randint(1, 11)
        )
        buffer = io.StringIO()
        line_terminator = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
        writer.writerows([[]] * rng.randint(0, 1) + [header])
        for _ in range(rng.randint(0, 6)):
            num_fields = rng.choice([len(header), rng.randint(0, len(header))])
            writer.writerow(generate_cell(rng) for _ in range(num_fields))
        content = buffer.getvalue().removesuffix(rng.choice(["", line_terminator]))
        files.append((f"{i}.csv", rng.choice(["", BOM]) + content))
    files += [("empty.csv", ""), ("long.csv", 'status\n"' + 'x""\n' * 30_000 + '"')]

    folder = write_folder(tmp_path, request_files=files)
    assert collect_multiset(read_request_files(spark, folder)) == collect_multiset(
        expected_records(folder)
    )


def test_malformed_file_does_not_affect_other_files(spark, tmp_path):
    files = [
        ("open quote.csv", 'request_id,status\nRQ1,"never closed\nRQ2,x'),
        ("surplus.csv", 'status,status\n1,2,3"4\r5'),
        ("good.csv", "status,request_id\nannullata,RQ3"),
    ]
    records_df = read_request_files(spark, write_folder(tmp_path, request_files=files))
    valid_rows = [row for row in records_df.collect() if row.file_name == "good.csv"]
    assert [(row.request_id, row.status) for row in valid_rows] == [
        ("RQ3", "annullata")
    ]


@parametrize_queries(read_request_files, on=["medium"])
def test_reads_sample_delivery(folder, result):
    assert collect_multiset(result) == collect_multiset(expected_records(folder))


@parametrize_queries(stage_files_with_defaults, on=["medium"])
def test_stages_sample_delivery(folder, result, tmp_path):
    files = read_table(folder, "request_files")
    raw_rows = [
        row for file in files for row in parse_records(file["content"], defaults=True)
    ]
    reference_sql = statement("stream_load_requests")
    expected = run_in_duckdb(
        write_folder(tmp_path, raw_requests=raw_rows), reference_sql
    )
    assert collect_multiset(result.drop_columns("first_file")) == collect_multiset(
        expected.drop_columns("date_key")
    )


def test_staging_tracks_first_source_file_and_quarantines_invalid_records(
    spark, warehouse, tmp_path
):
    landing_dir = Path(tmp_path, "inbox")
    row_prefix = "RQ1,CL1,FR1,OP1,2026-10-01 08:00"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(
        f"{HEADER}\n{row_prefix},0.0,30,COMPLETATA\n{row_prefix},,30,completata"
    )
    (landing_dir / "B.csv").write_text(
        f"{HEADER.replace('amount,', '')}\n{row_prefix},30,completata"
    )
    (landing_dir / "c.csv").write_text(
        f"{HEADER}\n{row_prefix},n.d.,30,completata\n{row_prefix},1,30,sospesa"
    )

    release = stage_delivery(warehouse, read_whole_files(spark, str(landing_dir)))
    staged_df = release.table("staged_files").select(
        "requested_at", "amount", "first_file"
    )
    requested_at = datetime(2026, 10, 1, 8)
    assert collect_multiset(staged_df) == collect_multiset(
        [(requested_at, Decimal(0), "B.csv"), (requested_at, None, "a.csv")]
    )
    quarantine_df = release.table("quarantine_staged_files")
    assert collect_multiset(
        quarantine_df.select("file_name", "unreadable_amount", "reasons")
    ) == collect_multiset([("c.csv", "n.d.", "bad_amount")])
