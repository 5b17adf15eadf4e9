"""Streaming file sources and replay of stored tables."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    get,
    lit,
    posexplode_outer,
    raise_error,
    transform,
    when,
)
from pyspark.sql.types import StructType

from starmart.functions.csv_text import (
    record_error,
    split_fields,
    split_records,
    unquote,
)
from starmart.functions.text import null_if_empty
from starmart.schema import TableSpec
from starmart.sources.scratch import create_scratch_folder

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 256


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def read_csv_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream records from the CSV files arriving in ``folder``, with all columns as strings.

    A malformed record or a header that does not match ``spec`` fails the query with an error naming
    the file. Each file is read whole by one task, which suits the small files of a live feed. Use
    a batch load for large files.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    indexed_records = posexplode_outer(split_records(col("value"))).alias(
        "line", "record"
    )
    records_df = reader.text(folder, wholetext=True).select(
        "_metadata.file_name", indexed_records
    )
    record = col("record")
    values = transform(split_fields(record), unquote)

    def raise_parse_error(reason: Column) -> Column:
        return raise_error(
            format_string("%s in %s: %.200s", reason, "file_name", record)
        )

    parse_error = record_error(record, len(spec.columns))
    is_data_row = (
        when(parse_error.isNotNull(), raise_parse_error(parse_error))
        .when(
            (col("line") == 0) & (values != lit(spec.columns)),
            raise_parse_error(lit("wrong_header")),
        )
        .otherwise(col("line") > 0)
    )
    columns = (
        null_if_empty(get("values", i)).alias(name)
        for i, name in enumerate(spec.columns)
    )
    return (
        records_df.filter(is_data_row).select(values.alias("values")).select(*columns)
    )


def replay_as_stream(
    df: DataFrame, min_batches: int = 3, stored_in: str | None = None
) -> DataFrame:
    """Replay a table in at least ``min_batches`` micro-batches to backfill a streaming job.

    Batches consist of whole files. If the ``stored_in`` folder has enough Parquet files, it is
    streamed directly; otherwise ``df`` is first split into enough files in a scratch folder.
    """
    spark, folder = df.sparkSession, stored_in
    num_files = _count_files(spark, folder) if folder else 0
    if num_files < max(min_batches, 2):
        folder = create_scratch_folder(spark, "replay")
        rows_per_file = ceil(df.count() / min_batches)
        df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
            folder
        )
        num_files = _count_files(spark, folder)
    return read_parquet_stream(
        spark, folder, df.schema, min(max(num_files // min_batches, 1), FILES_PER_BATCH)
    )


def _count_files(spark: SparkSession, folder: str) -> int:
    return spark.read.format("binaryFile").load(folder).count()
