"""Column expressions for parsing CSV records.

A record ends at an unquoted LF or CRLF. A quote is special only at the start of a field; the field
then extends to the next unescaped (not doubled) quote and must end there.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

BROKEN_QUOTING = "broken_quoting"
SURPLUS_FIELDS = "surplus_fields"

# Possessive quantifiers never backtrack, so a long field cannot overflow the regex engine's stack.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")[^,\n]*+)'
_LAST_FIELD_OPEN = rf'(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'


def without_line_end(line: Column) -> Column:
    """Strip the trailing CR, if any, from a line that was split on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def leaves_quote_open(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(rf"\A{_LAST_FIELD_OPEN}")


def keeps_quote_open(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field also ends inside one."""
    return ~line.contains('"') | line.rlike(
        rf'\A{_QUOTED_CONTENT}(?:\z|",{_LAST_FIELD_OPEN})'
    )


def closes_quote(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field correctly terminates its record."""
    return line.contains('"') & line.rlike(rf'\A{_QUOTED_CONTENT}"(?:,{_FIELD})*+\r?\z')


def split_records(content: Column) -> Column:
    """Split a file into records. A line that starts no valid record becomes its own record."""
    record_pattern = rf"{_FIELD}(?:,{_FIELD})*+\r?(?=\n|\z)|[^\n]*+"
    matches = regexp_extract_all(
        regexp_replace(content, r"\A\x{FEFF}", ""), lit(record_pattern), 0
    )
    return array_remove(transform(matches, without_line_end), "")


def record_error(record: Column, max_fields: Column | int) -> Column:
    """Return an error code for malformed quoting or more than ``max_fields`` fields, else null."""
    has_quotes = record.contains('"')
    is_malformed = has_quotes & ~record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    unquoted_field_count = (
        octet_length(record) - octet_length(replace(record, lit(","))) + 1
    )
    field_count = when(has_quotes, size(_extract_raw_fields(record))).otherwise(
        unquoted_field_count
    )
    return when(is_malformed, BROKEN_QUOTING).when(
        field_count > max_fields, SURPLUS_FIELDS
    )


def split_fields(record: Column) -> Column:
    """Split a well-formed record into fields, preserving their quotes."""
    return when(record.contains('"'), _extract_raw_fields(record)).otherwise(
        split(record, ",")
    )


def unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)


def _extract_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
