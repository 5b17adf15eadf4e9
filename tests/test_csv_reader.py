"""Test the parallel CSV reader on hand-written and random files. Malformed data is synthetic."""

import csv
import gzip
import random
from dataclasses import astuple

import pytest
from pyspark.sql.functions import spark_partition_id

from starmart.sources.csv_reader import read_csv, scan_csv
from tests.costs import measured
from tests.support import collect_multiset, get_physical_plan

SPLIT_SIZES = ["40", "1000000"]


@pytest.fixture
def scan(spark, tmp_path):
    """Return a function that writes each string to its own CSV file and scans the folder."""

    def write_and_scan(*contents: str, null_tokens=()):
        for i, content in enumerate(contents):
            (tmp_path / f"file {i}+.csv").write_bytes(content.encode())
        return scan_csv(spark, str(tmp_path), null_tokens)

    return write_and_scan


def read_sequentially(lines: list[str], num_columns: int) -> tuple[list, list]:
    """Return (rows, malformed) from Python's strict CSV reader, skipping one line per error."""
    rows, malformed, start = [], [], 0
    while start < len(lines):
        reader = csv.reader((line + "\n" for line in lines[start:]), strict=True)
        try:
            fields, lines_read = next(reader), reader.line_num
        except csv.Error:
            fields, lines_read = [], 1
            malformed.append(("broken_quoting", lines[start]))
        if len(fields) > num_columns:
            malformed.append(
                ("surplus_fields", "\n".join(lines[start : start + lines_read]))
            )
        elif fields:
            rows.append(
                tuple(
                    field or None
                    for field in fields + [""] * (num_columns - len(fields))
                )
            )
        start += lines_read
    return rows, malformed


@pytest.mark.parametrize("split_size", SPLIT_SIZES)
def test_parses_edge_cases_regardless_of_split_size(scan, configure, split_size):
    configure({"spark.sql.files.maxPartitionBytes": split_size})
    records = {
        "crlf,1,2\r\n": ("crlf", "1", "2"),
        "lf,1,2\n\n\r\n": ("lf", "1", "2"),
        "   \n": ("   ", None, None),
        "lone\rcr,NA,\\\n": ("lone\rcr", "NA", "\\"),
        '5" pipe,"two\nlines",7" pot\n': ('5" pipe', "two\nlines", '7" pot'),
        '"a\r\n\r\nb","c\nd,""e""","\r"\r\n': ("a\r\n\r\nb", 'c\nd,"e"', "\r"),
        '"\n",,"\n"\n': ("\n", None, "\n"),
        "a,b.c,d\n": ("a", "b.c", "d"),
        '"",last,"no line end"': (None, "last", "no line end"),
    }
    parsed = scan("\N{BYTE ORDER MARK}a,b.c,d\r\n" + "".join(records))
    assert parsed.rows.columns == ["a", "b.c", "d"]
    assert collect_multiset(parsed.rows) == collect_multiset(records.values())
    assert astuple(parsed.counts) == (len(records), 0, 0, 0)


@pytest.mark.parametrize("split_size", SPLIT_SIZES)
def test_malformed_records_do_not_affect_valid_records(scan, configure, split_size):
    configure({"spark.sql.files.maxPartitionBytes": split_size})
    valid_lines = "".join(f"{i},x\n" for i in range(20))
    parsed = scan(
        f'a,b\n1,"open\n{valid_lines}2,"two\nlines"\n3,Rossi, Figli\n4,"junk"after\n"cut'
    )
    assert parsed.rows.count() == 21 and astuple(parsed.counts) == (25, 3, 1, 0)
    assert collect_multiset(parsed.malformed) == collect_multiset(
        [
            ("file 0+.csv", "broken_quoting", '1,"open'),
            ("file 0+.csv", "surplus_fields", "3,Rossi, Figli"),
            ("file 0+.csv", "broken_quoting", '4,"junk"after'),
            ("file 0+.csv", "broken_quoting", '"cut'),
        ]
    )


@pytest.mark.parametrize("split_size", ["500", "1000000"])
def test_matches_sequential_reader_on_random_input(scan, configure, split_size):
    configure({"spark.sql.files.maxPartitionBytes": split_size})
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('",\na', weights, k=4_000))
        for weights in ([3, 2, 3, 1], None)
    ]
    parsed = scan(*(f"a,b,c\n{text}" for text in texts))
    rows, malformed = zip(*(read_sequentially(text.split("\n"), 3) for text in texts))
    assert collect_multiset(parsed.rows) == collect_multiset(sum(rows, []))
    assert collect_multiset(parsed.malformed.drop("file_name")) == collect_multiset(
        sum(malformed, [])
    )


@pytest.mark.parametrize(
    ("text", "is_shuffled"), [('say "a,b"', False), ("two\nlines", True)]
)
def test_single_file_is_split_across_partitions(
    spark, tmp_path, configure, text, is_shuffled
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    rows = [(str(i), "plain" if i % 9 else text) for i in range(600)]
    with open(tmp_path / "large.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "text"), *rows])

    df = read_csv(spark, str(tmp_path / "large.csv"))
    assert collect_multiset(df) == collect_multiset(rows)
    assert df.select(spark_partition_id()).distinct().count() > 4
    assert ("Exchange" in get_physical_plan(df)) == is_shuffled


@pytest.mark.parametrize(("text", "passes"), [("one line", 3), ("two\nlines", 7)])
def test_file_with_unclosed_quote_is_read_in_bounded_passes(
    spark, scan, tmp_path_factory, text, passes
):
    rows = [(str(i), "plain" if i else text) for i in range(2000)]
    csv_body = "".join(f'{row_id},"{value}"\n' for row_id, value in rows)
    with measured(spark, tmp_path_factory.mktemp("events")) as metrics:
        parsed = scan("id,text\n" + csv_body.replace("\n1000,", '\n7,"open\n1000,'))
        valid = collect_multiset(parsed.rows)
        malformed = collect_multiset(parsed.malformed.select("record"))
    assert (valid, malformed) == (
        collect_multiset(rows),
        collect_multiset([('7,"open',)]),
    )
    assert metrics.rows_read < (passes + 0.5) * len(rows)


@pytest.mark.parametrize("split_size", SPLIT_SIZES)
@pytest.mark.parametrize("text", ["one line", "two\nlines"])
def test_unclosed_quote_does_not_affect_null_empty_or_duplicate_records(
    scan, configure, split_size, text
):
    configure({"spark.sql.files.maxPartitionBytes": split_size})
    edge_cases = ",\n\n\r\nNA,x\r\n1\n1\nNA,NA,NA\n"
    parsed = scan(
        f'a,b\n0,"{text}"\n2,5"\n{edge_cases * 3}NA,"open\r\n{edge_cases}',
        null_tokens=["NA"],
    )
    rows = [(None, None), (None, "x"), ("1", None), ("1", None)]
    assert collect_multiset(parsed.rows) == collect_multiset(
        [("0", text), ("2", '5"'), *rows * 4]
    )
    assert collect_multiset(parsed.malformed.select("record")) == collect_multiset(
        [('NA,"open',), *[("NA,NA,NA",)] * 4]
    )
    assert astuple(parsed.counts) == (23, 1, 4, 4)


def test_header_only_files_have_no_records(scan):
    parsed = scan("a,b\n", '"a",b\n')
    assert parsed.rows.isEmpty() and parsed.malformed.isEmpty()
    assert (parsed.rows.columns, astuple(parsed.counts)) == (["a", "b"], (0, 0, 0, 0))


def test_null_tokens_are_matched_exactly_and_counted(scan):
    parsed = scan('a,NA\nNA,"N/A"\n NA,na\nNA,NA,surplus\n', null_tokens=["NA", "N/A"])
    assert collect_multiset(parsed.rows) == collect_multiset(
        [(None, None), (" NA", "na")]
    )
    assert (parsed.rows.columns, astuple(parsed.counts)) == (["a", "NA"], (3, 0, 1, 2))


def test_handles_empty_files_gzip_and_quoted_headers(scan, tmp_path):
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"a,b\n5,6\n"))
    parsed = scan("", "\n", "a,b", '\r\n"a",b\n3,4', "a,b\n1,2\n")
    assert collect_multiset(parsed.rows) == collect_multiset(
        [("1", "2"), ("3", "4"), ("5", "6")]
    )


@pytest.mark.parametrize("contents", [("a,b\n1,2\n", "b,a\na,b\n"), ('a,"b\n1,2\n',)])
def test_mismatched_or_malformed_headers_raise(scan, contents):
    with pytest.raises(ValueError, match="one and the same well-formed header"):
        scan(*contents)


def test_read_csv_raises_on_malformed_record(spark, tmp_path):
    (tmp_path / "names.csv").write_text("id,name\n1,Rossi, Figli\n")
    with pytest.raises(
        ValueError, match="surplus_fields in names.csv: '1,Rossi, Figli'"
    ):
        read_csv(spark, str(tmp_path))
