"""Read CSV files of any size in parallel without losing records.

Spark's CSV source cannot split a file that has quoted line breaks, and it misaligns or drops
malformed records. This module reads files as splittable lines of text and parses them with the
grammar in ``functions.csv_text``. Only the lines of multiline records are shuffled. An unclosed
quote invalidates only its own line. Results do not depend on input split boundaries.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)

from starmart.functions import csv_text
from starmart.functions.csv_text import (
    BROKEN_QUOTING,
    SURPLUS_FIELDS,
    record_error,
    split_fields,
    unquote,
)
from starmart.functions.measures import zero_if_null
from starmart.operators.partitions import limit_task_size
from starmart.sources.scratch import materialize


@dataclass(frozen=True)
class CsvCounts:
    """Counts of records (excluding headers), malformed records by reason, and null tokens."""

    records: int = 0
    broken_quoting: int = 0
    surplus_fields: int = 0
    token_cells: int = 0

    @property
    def malformed(self) -> int:
        return self.broken_quoting + self.surplus_fields


@dataclass(frozen=True)
class CsvTable:
    """The result of scanning CSV files.

    Attributes:
        rows: The well-formed records, as string columns named by the header.
        malformed: All other records, with ``file_name``, ``reason`` and the raw ``record``.
    """

    rows: DataFrame
    malformed: DataFrame
    counts: CsvCounts


def read_csv(
    spark: SparkSession, path: str, null_tokens: Collection[str] = ()
) -> DataFrame:
    """Return the rows from ``scan_csv``, failing if any record is malformed.

    Raises:
        ValueError: A record is malformed.
    """
    table = scan_csv(spark, path, null_tokens)
    if table.counts.malformed:
        file_name, reason, record = table.malformed.first()
        raise ValueError(
            f"{path} has {table.counts.malformed} malformed records,"
            f" such as this one with {reason} in {file_name}: {record[:200]!r}"
        )
    return table.rows


def scan_csv(
    spark: SparkSession, path: str, null_tokens: Collection[str] = ()
) -> CsvTable:
    """Read a UTF-8 CSV file or folder, using each file's first non-empty line as its header.

    Empty lines are skipped. Empty fields, values in ``null_tokens`` and missing trailing fields
    are read as null.

    Raises:
        ValueError: The files have different headers, or a header is malformed.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )
    nonempty_lines = lines.select("file", _record().alias("record")).filter(
        col("record") != ""
    )
    header, names = nonempty_lines.select("record", _parse_values()).first() or ("", [])

    records = nonempty_lines.filter(col("record") != header)
    can_parse_by_line, counts = _inspect_lines(lines, header, len(names), null_tokens)
    malformed_candidates = records
    if not can_parse_by_line:
        # Each input split becomes a block that later tasks read, join and sort as a whole.
        with limit_task_size(lines):
            records, names = _assemble_multiline_records(lines, path)
            malformed_candidates, counts = _store_malformed(
                records, len(names), null_tokens
            )

    reason = record_error(col("record"), len(names)) if counts.malformed else lit(None)
    valid_df = _parse_columns(records.filter(reason.isNull()), names, null_tokens)
    # The paths are URLs in which "+" is literal, so escape it before decoding.
    encoded_name = replace(substring_index("file", "/", -1), lit("+"), lit("%2B"))
    malformed_df = malformed_candidates.filter(reason.isNotNull()).select(
        url_decode(encoded_name), reason.cast("string"), "record"
    )
    return CsvTable(
        valid_df, malformed_df.toDF("file_name", "reason", "record"), counts
    )


def _parse_columns(
    records: DataFrame, names: list[str], null_tokens: Collection[str]
) -> DataFrame:
    fields = records.select(split_fields(col("record")).alias("fields"))
    values = fields.select(
        *(unquote(get("fields", i)).alias(f"_{i}") for i in range(len(names)))
    )
    columns = (
        when(~value.isin("", *null_tokens), value) for value in map(col, values.columns)
    )
    return values.select(*columns).toDF(*names)


def _record() -> Column:
    return csv_text.without_line_end(col("line"))


def _parse_values() -> Column:
    return transform(split_fields(col("record")), unquote)


def _validate_records(
    records: DataFrame, num_cols: int, null_tokens: Collection[str]
) -> DataFrame:
    """Add each record's parse error (``reason``) and null token count (``tokens``)."""
    record, token_count = col("record"), lit(0)
    if null_tokens:
        may_contain_token = greatest(lit(False), *map(record.contains, null_tokens))
        match_count = size(
            F.filter(_parse_values(), lambda value: value.isin(*null_tokens))
        )
        token_count = when(may_contain_token, match_count)
    return records.withColumns(
        {"reason": record_error(record, num_cols), "tokens": token_count}
    )


def _count_aggregates(is_record: Column) -> list[Column]:
    """Build the aggregate expressions that compute ``CsvCounts`` from validated records."""
    reason = when(is_record, col("reason"))
    token_count = when(is_record & reason.isNull(), col("tokens"))
    return [
        count_if(is_record).alias("records"),
        *(
            count_if(reason == error).alias(error)
            for error in (BROKEN_QUOTING, SURPLUS_FIELDS)
        ),
        zero_if_null(F.sum(token_count)).alias("token_cells"),
    ]


def _inspect_lines(
    lines: DataFrame, header: str, num_cols: int, null_tokens: Collection[str]
) -> tuple[bool, CsvCounts]:
    """Return whether every line can be parsed independently, and counts that are valid if so.

    This holds when ``header`` starts each file and never repeats, and no record spans lines.
    After a valid header, an open quote can only span lines if a later line could close it.
    """
    indexed_df = lines.withColumns(
        {"id": monotonically_increasing_id(), "record": _record()}
    )
    validated_df = _validate_records(indexed_df, num_cols, null_tokens)
    line = col("line")
    block = col("block")
    is_nonempty = col("record") != ""
    is_header = col("record") == header
    first_nonempty_id, first_header_id = (
        F.min(when((block == 0) & cond, col("id"))) for cond in (is_nonempty, is_header)
    )
    has_one_leading_header = (first_header_id == first_nonempty_id) & (
        count_if(is_header) == 1
    )

    first_opening = F.min(when(csv_text.leaves_quote_open(line), block))
    last_closing = F.max(when(csv_text.closes_quote(line), block).otherwise(-1))
    has_valid_header = bool_or(is_header & isnull("reason"))
    no_multiline = first_opening.isNull() | (
        has_valid_header & (last_closing < first_opening)
    )
    file_stats = validated_df.groupBy("file").agg(
        ((count_if(is_nonempty) == 0) | (has_one_leading_header & no_multiline))
        .eqNullSafe(True)
        .alias("is_plain"),
        *_count_aggregates(is_nonempty & ~is_header),
    )
    totals = (zero_if_null(F.sum(name)) for name in file_stats.columns[2:])
    fallback_file_count, *counts = file_stats.agg(
        count_if(~col("is_plain")), *totals
    ).first()
    return not fallback_file_count, CsvCounts(*counts)


def _store_malformed(
    records: DataFrame, num_cols: int, null_tokens: Collection[str]
) -> tuple[DataFrame, CsvCounts]:
    """Materialize the malformed records and count all records in the same pass."""
    observation = Observation()
    validated_df = _validate_records(records, num_cols, null_tokens).observe(
        observation, *_count_aggregates(lit(True))
    )
    malformed_df = validated_df.filter(isnotnull("reason")).select(*records.columns)
    return materialize(malformed_df, "malformed"), CsvCounts(**observation.get)


def _assemble_multiline_records(
    lines: DataFrame, path: str
) -> tuple[DataFrame, list[str]]:
    """Reassemble lines into data records (``file``, ``record``) and extract the column names."""
    # Materialize to keep line IDs stable: another scan might split and number lines differently.
    indexed_df = _with_quote_state(lines).withColumn(
        "id", monotonically_increasing_id()
    )
    numbered_df = _with_line_numbers(materialize(indexed_df, "lines"))
    span_lines = _multiline_spans(numbered_df).select(
        "file", explode(sequence("start", "end")).alias("number"), "start"
    )
    joined_df = numbered_df.join(
        materialize(span_lines, "tied-lines"), ["file", "number"], "left"
    )
    is_single_line = isnull("start") & ~col("is_header")

    # Merge multiline records and extract headers in one pass, reused by all later reads.
    sorted_lines = sort_array(collect_list(struct("number", "line")))
    merged_df = materialize(
        joined_df.filter(~is_single_line)
        .groupBy("file", "start", "is_header")
        .agg(array_join(sorted_lines.line, "\n").alias("line")),
        "stitched",
    )
    names = _header_names(merged_df, path)

    single_line_df = joined_df.filter(is_single_line)
    multiline_df = merged_df.filter(~col("is_header"))
    records = single_line_df.select("file", "line").union(
        multiline_df.select("file", "line")
    )
    return (
        records.select("file", _record().alias("record")).filter("record != ''"),
        names,
    )


def _header_names(lines: DataFrame, path: str) -> list[str]:
    headers = lines.filter("is_header").select(_record().alias("record"))
    is_valid = record_error(col("record"), size(_parse_values())).isNull()
    distinct_headers = (
        headers.select(when(is_valid, _parse_values())).distinct().take(2)
    )
    if len(distinct_headers) != 1 or distinct_headers[0][0] is None:
        raise ValueError(
            f"The files in {path} need one and the same well-formed header"
        )
    return distinct_headers[0][0]


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Flag whether each line ``opens`` a quote, and whether it ``keeps`` or ``closes`` an open one.

    An *anchor* is a line after which the quote state is known regardless of earlier lines. Nearly
    every line with quotes is an anchor; a lone quote is not, since it may open or close a field.
    """
    line, opens, keeps, closes = map(col, ("line", "opens", "keeps", "closes"))
    quote_flags = {
        "opens": csv_text.leaves_quote_open(line),
        "keeps": csv_text.keeps_quote_open(line),
        "closes": csv_text.closes_quote(line),
    }
    return lines.withColumns(quote_flags).withColumn(
        "is_anchor", ~keeps & ~(opens & closes)
    )


def _encode_anchor(position_col: str) -> Column:
    """Encode an anchor as twice its position, plus 1 if it opens a quote. Null for other lines."""
    return when(col("is_anchor"), 2 * col(position_col) + col("opens").cast("int"))


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add the per-file line ``number``, ``is_header``, and the last anchor of preceding blocks."""
    block_stats = lines.groupBy("file", "block").agg(
        count("*").alias("lines"),
        F.min("id").alias("first_id"),
        F.min(when(_record() != "", col("id"))).alias("first_filled"),
        F.max(_encode_anchor("id")).alias("last_anchor"),
    )
    file_window = Window.partitionBy("file")
    offset = col("shift")
    preceding = file_window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = (
        block_stats.withColumn(
            "shift", zero_if_null(F.sum("lines").over(preceding)) - col("first_id")
        )
        .withColumn(
            "header_number", F.min(col("first_filled") + offset).over(file_window)
        )
        .withColumn(
            "inherited_anchor", F.max(col("last_anchor") + 2 * offset).over(preceding)
        )
    )
    return (
        lines.join(materialize(block_offsets, "blocks"), ["file", "block"])
        .withColumn("number", col("id") + offset)
        .withColumn("is_header", col("number") == col("header_number"))
    )


def _multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``file`` and the ``start`` and ``end`` line numbers of each multiline record."""
    number, opens, keeps, closes = map(col, ("number", "opens", "keeps", "closes"))
    anchor, step, was_open = map(col, ("anchor", "step", "was_open"))
    block_window, anchor_window = (
        Window.partitionBy("file", key).orderBy(number) for key in ("block", "anchor")
    )

    def max_preceding(value: Column, window: WindowSpec) -> Column:
        return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    # Between anchors, each line either forces the quote state to open or toggles it.
    last_open = coalesce(
        max_preceding(when(~closes, step), anchor_window), zero_if_null(anchor) % 2 - 1
    )
    is_start = opens & ~(was_open & (keeps | closes))
    start = coalesce(
        max_preceding(when(is_start, number), anchor_window), shiftright(anchor, 1)
    )
    return (
        lines.filter(opens | ~keeps)
        .withColumn(
            "anchor",
            coalesce(
                max_preceding(_encode_anchor("number"), block_window),
                "inherited_anchor",
            ),
        )
        .withColumn("step", row_number().over(anchor_window))
        .withColumn("was_open", (step - last_open) % 2 == 1)
        .withColumn("start", start)
        .filter(was_open & closes)
        .select("file", "start", number.alias("end"))
    )
