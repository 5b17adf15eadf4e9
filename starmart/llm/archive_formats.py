"""Web archive record formats: parse ARC versions 1 and 2, and parse and serialize WARC 1.1."""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

HTTP_RESPONSE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_MAGIC = b"\x1f\x8b"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# ARC record header patterns, by version. Old crawlers left spaces in URLs and media types.
_ARC_START = r"(?P<url>[A-Za-z].*?) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<media_type>.*?)"
_ARC_LINES = {
    "1": re.compile(_ARC_START + r" (?P<length>\d{1,18})\r?", re.ASCII),
    "2": re.compile(
        _ARC_START + r" (?P<result_code>\d+|-) (?P<checksum>\S+) (?P<location>\S+)"
        r" (?P<offset>\d+|-) (?P<filename>\S+) (?P<length>\d{1,18})\r?",
        re.ASCII,
    ),
}
_LINE_ENDS = re.compile(rb"[\r\n]*")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class Record:
    """A WARC record, consisting of header ``fields`` and a content ``block``."""

    fields: dict[str, str]
    block: bytes

    def split_block(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP headers (empty if absent) and payload."""
        if not self.fields.get("Content-Type", "").startswith("application/http"):
            return b"", self.block
        header_end = _HEADER_END.search(self.block)
        payload_offset = header_end.end() if header_end else len(self.block)
        return self.block[:payload_offset], self.block[payload_offset:]

    def as_revisit(self, record_id: str, target_uri: str, date: str) -> "Record":
        """Return a ``revisit`` record that omits the payload and refers to the given original."""
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": target_uri,
            "WARC-Refers-To-Date": date,
        }
        return Record(self.fields | revisit_fields, self.split_block()[0])

    def compressed(self) -> bytes:
        """Serialize the record as a standalone gzip member so that readers can seek to it."""
        block_fields = {
            "WARC-Block-Digest": _digest(self.block),
            "Content-Length": len(self.block),
        }
        header = "".join(
            f"{name}: {value}\r\n"
            for name, value in (self.fields | block_fields).items()
        )
        serialized = f"WARC/1.1\r\n{header}\r\n".encode() + self.block + b"\r\n\r\n"
        return zlib.compress(serialized, level=3, wbits=zlib.MAX_WBITS | 16)


def parse_warc_records(content: bytes) -> Iterator[Record]:
    """Yield the records of a plain or gzipped WARC file.

    Raises:
        ValueError: The file is corrupt.
    """
    data, offset = _decompress(content), 0
    while (offset := _LINE_ENDS.match(data, offset).end()) < len(data):
        header_end = _HEADER_END.search(data, offset)
        if not header_end or not data.startswith(b"WARC/", offset):
            raise ValueError(f"No WARC record starts at byte {offset}")
        header = data[offset : header_end.start()].decode(errors="replace")
        lines = re.sub(r"\r?\n[ \t]+", " ", header).split("\n")[1:]
        fields = {
            name: value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = fields.get("Content-Length", "")
        if not length.isdecimal() or header_end.end() + int(length) > len(data):
            raise ValueError(
                f"The WARC record at byte {offset} is cut short or has no length"
            )
        offset = header_end.end() + int(length)
        yield Record(fields, data[header_end.end() : offset])


def parse_arc_records(content: bytes, source: str) -> Iterator[Record]:
    """Parse a plain or gzipped ARC file and yield each record converted to WARC.

    Record IDs are derived from ``source``, which identifies the file, and the record's offset. A
    byte range not covered by a valid header becomes a ``resource`` with an ``ARC-Damage`` field.
    """
    data, offset = _decompress(content), 0
    version, date = "1", _UNKNOWN_DATE
    while (start := _LINE_ENDS.match(data, offset).end()) < len(data):
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source}#{start}')}>"
        if header := _parse_arc_header(data, start, version):
            version = header.version
            date = header.date
            offset = header.end
            record = _to_warc_record(header, data[header.start : header.end])
        else:
            offset = _next_line_offset(data, start)
            while offset < len(data) and not _parse_arc_header(data, offset, version):
                offset = _next_line_offset(data, offset)
            corrupt_record_fields = {
                "WARC-Type": "resource",
                "WARC-Target-URI": record_id.strip("<>"),
                "Content-Type": "application/octet-stream",
                "ARC-Damage": f"no valid record at byte {start}",
            }
            record = Record(corrupt_record_fields, data[start:offset])
        record.fields.update({"WARC-Record-ID": record_id, "WARC-Date": date})
        yield record


@dataclass(frozen=True)
class _ArcHeader:
    """A parsed ARC header line with the declared start and end offsets of the record content."""

    version: str
    values: dict[str, str]
    date: str
    start: int
    end: int


def _parse_arc_header(data: bytes, offset: int, version: str) -> _ArcHeader | None:
    """Parse the ARC header line at ``offset``.

    Return None if the line is invalid or the declared content does not end at a line boundary.
    """
    start = _next_line_offset(data, offset)
    line = data[offset:start].decode(errors="replace").removesuffix("\n")
    is_filedesc = line.startswith("filedesc:") and data.startswith(
        (b"1 ", b"2 "), start
    )
    if is_filedesc:
        version = chr(data[start])
    if not (header_match := _ARC_LINES[version].fullmatch(line)):
        return None
    digits = header_match["date"].ljust(14, "0")
    try:
        date = datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}").isoformat() + "Z"
    except ValueError:
        return None
    end = start + int(header_match["length"])
    # ARC writers differ on whether the filedesc record's length includes its blank line.
    if (
        end < len(data)
        and not is_filedesc
        and not data.startswith((b"\n", b"\r\n"), end)
    ):
        return None
    return _ArcHeader(version, header_match.groupdict(), date, start, end)


def _to_warc_record(header: _ArcHeader, block: bytes) -> Record:
    url, ip, media_type = (header.values[name] for name in ("url", "ip", "media_type"))
    is_http = block.startswith(b"HTTP/")
    if url.startswith("filedesc:") and not is_http:
        metadata = {
            "format": "WARC File Format 1.1",
            "description": f"converted from ARC version {header.version}, {url}",
            "arc-version-block": block.decode(errors="replace"),
        }
        text = "".join(
            f"{name}: {' '.join(value.split())}\r\n" for name, value in metadata.items()
        )
        fields = {"WARC-Type": "warcinfo", "Content-Type": "application/warc-fields"}
        return Record(fields, text.encode())

    if "/" not in media_type:
        media_type = "application/octet-stream"
    fields = {
        "WARC-Type": "response" if is_http or url.startswith("dns:") else "resource",
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: f"%{ord(match[0]):02X}", url
        ),
        "Content-Type": HTTP_RESPONSE if is_http else " ".join(media_type.split()),
    }
    record = Record(fields, block)
    fields["WARC-Payload-Digest"] = _digest(record.split_block()[1])
    if ip not in ("-", "0", "0.0.0.0"):
        fields["WARC-IP-Address"] = ip
    if len(block) < header.end - header.start:
        fields["WARC-Truncated"] = "unspecified"
    for name in ("result_code", "checksum", "location"):
        if header.values.get(name, "-") != "-":
            fields[f"ARC-{name.title().replace('_', '-')}"] = header.values[name]
    return record


def _next_line_offset(data: bytes, offset: int) -> int:
    return data.find(b"\n", offset) + 1 or len(data)


def _digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def _decompress(content: bytes) -> bytes:
    if not content.startswith(_GZIP_MAGIC):
        return content
    try:
        return gzip.GzipFile(fileobj=io.BytesIO(content)).read()
    except (EOFError, OSError, zlib.error) as error:
        raise ValueError(f"The gzip data is damaged: {error}") from error
