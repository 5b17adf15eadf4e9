"""Parse deliveries of many small CSV files, each with its own header.

Spark's CSV source applies one header to all files. This module reads each file as a row of
``file_name`` and ``content`` and parses it with column expressions, so a malformed file cannot
corrupt records from other files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from starmart.functions.csv_text import unquote
from starmart.functions.text import null_if_empty
from starmart.schema import TableSpec

# Possessive quantifiers never backtrack, so a long field cannot overflow the regex engine's stack.
_FIELD = r'(?:"[^"]*+")*+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = r"\A[\r\n]*+\x{FEFF}"


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each UTF-8 file under ``path`` as one row of ``file_name`` and ``content``."""
    files = spark.read.text(path, wholetext=True)
    return files.select("_metadata.file_name", col("value").alias("content"))


def parse_file_records(
    files: DataFrame, spec: TableSpec, *, defaults: bool = False
) -> DataFrame:
    """Parse files into one row per record, with ``file_name`` and the table's columns as strings.

    Columns are matched by header name, and blank lines are skipped. Empty fields and missing
    trailing fields are null. A column missing from a file is also null, or takes the table's
    default if ``defaults`` is set.
    """
    content = regexp_replace("content", _BYTE_ORDER_MARK, "")
    split_df = files.select(
        "file_name", regexp_extract_all(content, lit(_RECORD), 0).alias("records")
    )
    with_header_df = split_df.withColumn(
        "header", transform(_split_fields(get("records", 0)), unquote)
    )
    positions = {
        f"{name}_at": array_position("header", name).cast("int")
        for name in spec.columns
    }
    # With a non-outer explode, the optimizer's empty-array filter would split each file twice more.
    records = (
        with_header_df.withColumns(positions)
        .select(
            "file_name", *positions, posexplode_outer("records").alias("line", "record")
        )
        .filter(col("line") > 0)
    )

    def get_field(name: str) -> Column:
        position = col(f"{name}_at")
        value = null_if_empty(unquote(get("fields", position - 1)))
        return when(position > 0, value).otherwise(
            spec.defaults.get(name) if defaults else None
        )

    # One file may hold much of a delivery, so rebalance before further parsing to avoid skew.
    rebalanced_df = records.hint("rebalance").withColumn(
        "fields", _split_fields(col("record"))
    )
    return rebalanced_df.select(
        "file_name", *(get_field(name).alias(name) for name in spec.columns)
    )


def _split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))
