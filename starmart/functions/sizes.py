"""Table size estimation for broadcast joins."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, octet_length

from starmart.functions.measures import zero_if_null

MAX_BROADCAST_BYTES = 64 * 1024**2

_ROW_OVERHEAD_BYTES = 48


def estimate_memory_bytes(*columns: str) -> Column:
    """Return an aggregate estimating the size in bytes of a hash table of these string columns."""
    return zero_if_null(
        F.sum(octet_length(concat_ws("", *columns)) + _ROW_OVERHEAD_BYTES)
    )
