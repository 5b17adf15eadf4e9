"""Test ARC-to-WARC conversion on synthetic captures, some of them deliberately corrupted."""

import gzip
import hashlib
from base64 import b32encode

import pytest
from pyspark.sql.functions import col

from starmart.llm import archives
from starmart.llm.archive_formats import parse_arc_records, parse_warc_records
from starmart.llm.archives import convert_arc, load_archives, read_warc, save_archives
from tests.llm.support import with_clashing_columns
from tests.support import collect_multiset, create_dataframe

SCHEMA = "name string, content binary"
HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that mimics both ARC and WARC record headers.
HEADER_LIKE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\n\nhttp://decoy.example/ 0 19990101000000 text/html 0\n\n\xff\x00"


def record(url: str, block: bytes, date="19961104142103", between="text/html") -> bytes:
    return f"{url} 192.0.2.7 {date} {between} {len(block)}\n".encode() + block + b"\n"


def build_arc_file(*records: bytes) -> bytes:
    version_block = (
        b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    )
    return record(
        "filedesc://test.arc", version_block, between="text/plain"
    ) + b"".join(records)


def convert_arc_to_warc(content: bytes) -> list:
    return list(
        parse_warc_records(
            b"".join(r.compressed() for r in parse_arc_records(content, "test"))
        )
    )


def test_arc_v1_records_get_warc_types_dates_ids_and_digests():
    arc_records = [
        build_arc_file(),
        record(
            "http://a.example/old page",
            HTTP_HEADERS + HEADER_LIKE_PAYLOAD,
            between="text/html; charset=x",
        ),
        record(
            "dns:a.example", b"a.example. 60 IN A 192.0.2.7", "199611041421", "text/dns"
        ),
        record("ftp://a.example/empty", b"", between="no-type"),
    ]
    records = convert_arc_to_warc(b"".join(arc_records))
    _, http_fields, dns_fields, ftp_fields = (r.fields for r in records)
    record_types = [r.fields["WARC-Type"] for r in records]
    assert record_types == ["warcinfo", "response", "response", "resource"]
    assert records[1].split_block() == (HTTP_HEADERS, HEADER_LIKE_PAYLOAD)
    assert http_fields["WARC-Target-URI"] == "http://a.example/old%20page"
    assert (http_fields["WARC-Date"], http_fields["WARC-IP-Address"]) == (
        "1996-11-04T14:21:03Z",
        "192.0.2.7",
    )
    for field, data in (
        ("WARC-Payload-Digest", HEADER_LIKE_PAYLOAD),
        ("WARC-Block-Digest", HTTP_HEADERS + HEADER_LIKE_PAYLOAD),
    ):
        assert (
            http_fields[field]
            == "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()
        )
    assert (dns_fields["Content-Type"], dns_fields["WARC-Date"]) == (
        "text/dns",
        "1996-11-04T14:21:00Z",
    )
    assert ftp_fields["Content-Type"] == "application/octet-stream"
    assert len({r.fields["WARC-Record-ID"] for r in records}) == 4
    assert convert_arc_to_warc(b"".join(map(gzip.compress, arc_records))) == records


def test_arc_v2_headers_are_parsed_with_v2_fields():
    v2_header = record(
        "filedesc://t", b"2 0 Test\nlegend\n", between="text/plain 200 - - 0 t"
    )
    redirect = record(
        "http://a.example/",
        HTTP_HEADERS,
        between="text/html 301 f00d http://b.example/ 99 t",
    )
    fields = convert_arc_to_warc(
        v2_header + redirect + build_arc_file(record("http://c.example/", HTTP_HEADERS))
    )[1].fields
    assert (fields["ARC-Result-Code"], fields["ARC-Location"]) == (
        "301",
        "http://b.example/",
    )
    assert (
        "ARC-Damage"
        in convert_arc_to_warc(v2_header + record("http://c.example/", HTTP_HEADERS))[
            1
        ].fields
    )


def test_preserves_corrupt_records_and_resumes_parsing():
    wrong_length = record("http://a.example/", HTTP_HEADERS + b"body").replace(
        b"body", b"longer body"
    )
    invalid_date = record("http://b.example/", b"x", date="19961399000000")
    incomplete = record("http://d.example/", HTTP_HEADERS + b"cut short")[:-4]
    records = convert_arc_to_warc(
        build_arc_file(
            wrong_length,
            invalid_date,
            record("http://c.example/", HTTP_HEADERS),
            incomplete,
        )
    )
    _, corrupt, intact, truncated = records
    assert (
        "ARC-Damage" in corrupt.fields and corrupt.block == wrong_length + invalid_date
    )
    assert intact.fields["WARC-Target-URI"] == "http://c.example/"
    assert (
        "WARC-Truncated" in truncated.fields
        and truncated.block == HTTP_HEADERS + b"cut sh"
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_deduplicates_payloads_across_files(
    spark, tmp_path, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(archives, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    arc_dir = tmp_path / "arc"
    warc_dir = str(tmp_path / "a b")
    large_payload = b"x" * 1000
    small_payload = b"y" * 999
    arc_dir.mkdir()
    for year in (1998, 1997, 1999):
        url, date = f"http://{year}/", f"{year}0101000000"
        captures = (
            record(url, HTTP_HEADERS + payload, date)
            for payload in (large_payload, small_payload)
        )
        (arc_dir / f"{year}.arc").write_bytes(build_arc_file(*captures))

    assert save_archives(convert_arc(load_archives(spark, str(arc_dir))), warc_dir) == 3
    records = (
        read_warc(load_archives(spark, warc_dir))
        .filter("record_type != 'warcinfo'")
        .collect()
    )
    (original,) = (row for row in records if row.payload == large_payload)
    assert original.target_uri == "http://1997/" and original.name.endswith(".warc.gz")
    revisits = [row for row in records if row.record_type == "revisit"]
    expected_revisit = (
        original.record_id,
        original.payload_digest,
        HTTP_HEADERS.decode(),
        b"",
    )
    assert [
        (r.refers_to, r.payload_digest, r.http_headers, r.payload) for r in revisits
    ] == [expected_revisit] * 2
    assert sum(row.payload == small_payload for row in records) == 3
    with pytest.raises(FileExistsError):
        save_archives(load_archives(spark, str(arc_dir)), warc_dir)


def test_custom_priority_selects_the_retained_response(spark):
    content = build_arc_file(
        *(record(f"http://{host}/", HTTP_HEADERS + b"same") for host in "bca")
    )
    warc_df = convert_arc(
        create_dataframe(spark, [("a.arc", content)], SCHEMA), 1, col("target_uri")
    )
    assert collect_multiset(
        read_warc(warc_df).filter("record_type = 'response'").select("target_uri")
    ) == collect_multiset([("http://c/",)])


def test_handles_edge_case_rows(spark, tmp_path):
    arc_with_duplicates = build_arc_file(
        *[record("http://a.example/", HTTP_HEADERS + b"long" * 3_000_000)] * 2
    )
    rows = [
        ("null", None),
        ("empty", b""),
        (None, arc_with_duplicates),
        (None, arc_with_duplicates),
        (None, b"not an archive"),
    ]
    input_df = with_clashing_columns(
        create_dataframe(spark, rows, SCHEMA), "source", "revisits", "payload"
    )
    save_archives(convert_arc(input_df), str(tmp_path / "some"))
    record_types_df = read_warc(load_archives(spark, str(tmp_path / "some"))).select(
        "record_type"
    )
    assert collect_multiset(record_types_df) == collect_multiset(
        [("warcinfo",), ("response",), ("revisit",), ("resource",)]
    )

    assert (
        save_archives(
            convert_arc(create_dataframe(spark, [], SCHEMA)), str(tmp_path / "none")
        )
        == 0
    )
    assert read_warc(load_archives(spark, str(tmp_path / "none"))).count() == 0


def test_unreadable_archives_raise_descriptive_errors(spark):
    with pytest.raises(Exception, match="cut.arc.gz: The gzip data is damaged"):
        convert_arc(
            create_dataframe(
                spark, [("cut.arc.gz", gzip.compress(build_arc_file())[:-9])], SCHEMA
            )
        )
    with pytest.raises(ValueError, match="cut short"):
        list(parse_warc_records(b"WARC/1.0\r\nContent-Length: 9\r\n\r\nshort"))
