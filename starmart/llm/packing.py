"""Pack documents into fixed-length training sequences with minimal padding.

``chunk_documents`` tokenizes documents and splits only those that exceed the sequence length.
``pack`` assigns each chunk to a sequence by minimum bin slack (Gupta and Ho, 1999, with the seeding
of Fleszar and Hindi, 2002), and ``assemble`` builds the sequences.

The plan is computed from a histogram of chunk lengths, so its cost and size depend only on the
sequence length, while every chunk in the corpus remains a candidate for every gap.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    inline,
    lit,
    rpad,
    struct,
    when,
    xxhash64,
)

from starmart.llm.arrays import (
    binary_array,
    counts_to_offsets,
    concat_ranges,
    counts_to_row_indices,
)
from starmart.llm.frames import select_id_and_text, split_batches
from starmart.llm.tokens import Encoder, Vocabulary
from starmart.operators.frames import literal
from starmart.operators.ordering import running_count, with_running_aggregates

ADDED_COLUMNS = ("sequence_id", "offset")
ID_TYPE = np.dtype("<u4")

# Larger batches have a higher share of repeated words, which are tokenized only once.
_TEXT_BYTES_PER_BATCH = 6 * 1024**2
_PLACEMENTS_TYPE = (
    "array<struct<length long, first_rank long, end_rank long, per_sequence long,"
    " first_sequence long, first_offset long>>"
)


def chunk_documents(
    documents: DataFrame, vocabulary: Vocabulary, eos_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks of ``capacity`` tokens.

    The last chunk may be shorter. Each row has the ``doc_id``, the chunk's ``start`` and
    ``length``, the document's token count ``doc_tokens``, and the token ``ids`` as little-endian
    uint32. Null or empty text yields only ``eos_id``. Rows with a null or duplicate ``doc_id`` are
    chunked like any other.
    """
    vocab_broadcast = documents.sparkSession.sparkContext.broadcast(vocabulary.ids)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, size=_TEXT_BYTES_PER_BATCH):
            encoder = encoder or Encoder(Vocabulary(vocab_broadcast.value))
            ids, counts = encoder.encode(batch["text"])
            ids = np.insert(ids.astype(ID_TYPE, copy=False), np.cumsum(counts), eos_id)
            chunk_counts = counts // capacity + 1
            doc_index = counts_to_row_indices(chunk_counts)
            start = capacity * concat_ranges(0, chunk_counts)
            doc_tokens = counts[doc_index] + 1
            length = np.minimum(doc_tokens - start, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens,
                    "ids": binary_array(
                        ids, counts_to_offsets(length) * ID_TYPE.itemsize
                    ),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return select_id_and_text(documents).mapInArrow(chunk_batches, schema)


def pack(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in it, both zero-based and gapless.

    Requires ``doc_id``, ``start`` and ``length``. Other columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. The result is independent of partitioning.
    Chunks of equal length are ordered by a hash of their id and start, so that adjacent documents
    in the corpus are not packed together. Duplicate chunks are each assigned a position. Empty
    input produces no sequences.

    ``chunks`` is scanned several times, so materialize it first.

    Raises:
        ValueError: A length is null or outside the range 1 to ``capacity``.
    """
    length = col("length").cast("long")
    counts = dict(
        chunks.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    plan = literal(
        list(_iter_placements(plan_sequences(counts, capacity))), _PLACEMENTS_TYPE
    )
    placements = chunks.sparkSession.range(1, numPartitions=1).select(inline(plan))

    keyed = chunks.drop(*ADDED_COLUMNS).select(
        struct("*").alias("piece"),
        length.alias("length"),
        xxhash64("doc_id", "start").alias("draw"),
    )
    ranked = with_running_aggregates(
        keyed, ["length"], ["draw"], sum(counts.values()), rank=running_count()
    )
    assigned = ranked.join(broadcast(placements), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble(packed: DataFrame, pad_id: int, capacity: int = 2048) -> DataFrame:
    """Build one row per ``sequence_id`` with padded ``ids`` and per-chunk ``doc_ids``, ``lengths``.

    A trainer needs the lengths to mask attention across document boundaries.
    """
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (packing pattern, repeat count) pairs that cover the length histogram ``counts``.

    Each pattern combines the longest remaining chunk with the chunks that minimize slack. It stays
    optimal until too few chunks of one of its lengths remain, so it is computed once and repeated.
    """
    remaining = +Counter(dict(sorted(counts.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1

        repeats = min(remaining[length] // count for length, count in pattern.items())
        yield pattern, repeats
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]


def solve_subset_sum(counts: Mapping[int, int], capacity: int) -> Counter:
    """Select chunks from the histogram ``counts`` to maximize total length within ``capacity``.

    Bit s of ``sums`` is set if the lengths seen so far can add up to s. Ties favour the lengths
    listed first.
    """
    sums, capacity_mask = 1, 2 ** (capacity + 1) - 1
    steps = []
    for length, count in counts.items():
        if sums >> capacity:
            break
        usable = min(count, capacity // length)
        group_size = 1
        if usable:
            steps.append((length, sums))
        # Binary decomposition: groups of 1, 2, 4, ... chunks cover every count up to ``usable``.
        while usable:
            group_size = min(group_size, usable)
            sums |= (sums << group_size * length) & capacity_mask
            usable = usable - group_size
            group_size = 2 * group_size

    selected = Counter()
    remaining = sums.bit_length() - 1
    for length, previous_sums in reversed(steps):
        while not previous_sums >> remaining & 1:
            selected[length] += 1
            remaining -= length
    return selected


def _iter_placements(plan: Iterable[tuple[Counter, int]]) -> Iterator[dict[str, int]]:
    """Yield the range of chunk ranks and their placement for each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + count * repeats,
                "per_sequence": count,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            next_rank[length] += count * repeats
            offset += count * length
        first_sequence += repeats
