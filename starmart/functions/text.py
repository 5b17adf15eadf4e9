"""Text normalization for exported cells."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, collate, lit, lower, substring, upper, when

# All code points treated as whitespace when trimming a cell.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)


def null_if_empty(cell: Column) -> Column:
    """Convert empty strings to null."""
    return when(cell != "", cell)


def trim_cell(cell: Column) -> Column:
    """Trim whitespace. Empty cells become null; whitespace-only cells become ``''``."""
    # Fast path: most cells start and end with a visible ASCII character, and checking for that is
    # ten times faster than looking up both ends in the whitespace set.
    last_byte = substring(cell.cast("binary"), -1, 1)
    is_trimmed = (cell >= "!") & (cell < "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, cell).otherwise(btrim(null_if_empty(cell), lit(WHITESPACE)))


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode rules. Plain ``lower`` would use each executor's locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def upper_case(text: Column) -> Column:
    """Uppercase text using Unicode rules, regardless of locale."""
    return upper(collate(text, "UNICODE")).cast("string")
