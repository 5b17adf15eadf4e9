"""Reproducibly shuffle a table into shards whose row counts differ by at most one.

Rows are numbered in id order, and a keyed permutation maps each row number to a position.
Position p is slot ``p // n_shards`` of shard ``p % n_shards``. The permutation is stateless and
invertible, so a data loader can locate any row without an index.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct, to_json, xxhash64

from starmart.llm.arrays import nth_hash, mix64
from starmart.operators.ordering import running_count, with_running_aggregates

ADDED_COLUMNS = ("row_number", "shard", "slot")

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers from 0 to ``size - 1``.

    Uses a Feistel network whose domain is ``size`` rounded up to a power of four. Out-of-range
    results are permuted again until in range (cycle walking), which takes fewer than four
    iterations on average (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    """

    size: int
    seed: int = 0

    def position_of(self, row_numbers: np.ndarray) -> np.ndarray:
        return self._walk(row_numbers, self._keys())

    def number_at(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return nth_hash(
            np.array([self.seed % 2**64], np.uint64), np.arange(_FEISTEL_ROUNDS)
        )

    def _walk(self, numbers: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(numbers).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = 2**half_bits - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            # Undo the final swap so that reversing the round keys inverts the network.
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``row_number`` (ordered by ``key``), ``shard`` and ``slot`` (index within the shard).

    All three are zero-based and gapless, and replace existing columns of the same name. They depend
    on the data and the seed, but not on partitioning. Null keys sort first, ties are broken by a
    content hash, and duplicate rows each get a slot. Empty input produces empty output.

    The rows are shuffled once, in blocks of similar size; no task sorts a whole shard.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    nested = df.drop(*ADDED_COLUMNS).select(struct("*").alias("row"))
    keyed = nested.select(
        "row", nested.row[key].alias("key"), xxhash64(to_json("row")).alias("tiebreak")
    )
    n_rows = df.count()
    numbered = with_running_aggregates(
        keyed, [], ["key", "tiebreak"], n_rows, row_number=running_count()
    )
    permutation = Permutation(n_rows, seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.position_of(row_numbers.to_numpy()))

    return numbered.withColumn("position", permute("row_number")).select(
        "row.*",
        "row_number",
        (col("position") % n_shards).cast("int").alias("shard"),
        expr(f"position div {n_shards}").alias("slot"),
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the output of ``assign_shards`` to a new folder, partitioned as ``shard=<n>``.

    Multiple tasks can write one shard. Reading its Parquet files in name order gives slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
