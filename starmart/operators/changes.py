"""Change detection and upserts between two versions of a table. The key must be unique in both."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from starmart.schema import TableSpec

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def detect_changes(
    incoming: DataFrame, stored: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the new or changed rows of ``incoming``, labeled with their ``action``.

    The ``stored`` column holds the previous values. The comparison is null-safe.
    """
    values = struct(*spec.columns[1:])
    stored_values = stored.select(spec.key, values.alias("stored"))
    return (
        incoming.join(stored_values, spec.key, "left")
        .filter(~values.eqNullSafe(col("stored")))
        .withColumn("action", when(isnull("stored"), INSERTED).otherwise(UPDATED))
    )


def unmatched_stored_rows(
    stored: DataFrame, incoming: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the stored rows whose key is not in ``incoming``."""
    return stored.join(incoming.select(spec.key), spec.key, "left_anti")


def upsert(stored: DataFrame, incoming: DataFrame, spec: TableSpec) -> DataFrame:
    """Return all incoming rows plus the stored rows whose key is not in ``incoming``."""
    unmatched = unmatched_stored_rows(stored, incoming, spec)
    return unmatched.select(*spec.columns).unionByName(incoming.select(*spec.columns))
