"""Staging of the request files delivered by branches."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.cleaning import passes_cleaning, standardize
from starmart.operators.validation import (
    is_accepted,
    row_error_conditions,
    with_rejection_reasons,
)
from starmart.plans.loading.layout import quarantine_table_name
from starmart.schema import REQUESTS
from starmart.session import run_concurrently
from starmart.sources.deliveries import parse_file_records
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.warehouse import Release, Warehouse

log = logging.getLogger(__name__)

STAGED_FILES = "staged_files"


@scratch_scope()
def stage_delivery(warehouse: Warehouse, files: DataFrame) -> Release:
    """Overwrite the staging table with the deduplicated, well-formed records of a delivery.

    ``first_file`` is the first file, by name, that contains the record. Records with a missing or
    unparseable value are quarantined with their file name. Key validation is deferred to the load.
    """
    records = standardize(parse_file_records(files, REQUESTS, defaults=True), REQUESTS)
    # Materialize before filtering to prevent predicate pushdown into the task that splits a file.
    cleaned_df = materialize(records, "delivered-records").filter(
        passes_cleaning(REQUESTS)
    )
    validated_df = with_rejection_reasons(cleaned_df, row_error_conditions(REQUESTS))
    staged_df = (
        validated_df.filter(is_accepted())
        .groupBy(*REQUESTS.columns)
        .agg(F.min("file_name").alias("first_file"))
    )

    draft = warehouse.draft()
    writes = [
        partial(draft.replace, STAGED_FILES, staged_df),
        partial(
            draft.replace,
            quarantine_table_name(STAGED_FILES),
            validated_df.filter(~is_accepted()),
        ),
    ]
    log.info(
        "Staged %d records and set %d aside", *run_concurrently(warehouse.spark, writes)
    )
    return draft.publish()
