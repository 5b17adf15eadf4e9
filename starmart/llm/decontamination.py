"""Detect documents contaminated with benchmark items, even when passages are reordered.

Texts are tokenized into lowercase words without punctuation. A *seed* is an n-gram of ``min_match``
words. A single pass over the corpus reduces each document to the spans that match a Bloom filter of
benchmark seeds; no tile can fall outside them. Joining on seeds pairs these excerpts with candidate
items, and greedy string tiling measures how much of each item the document covers.

The Bloom filter is bounded in size and is only an optimization. The benchmark itself is joined, not
broadcast.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_or,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starmart.llm.arrays import list_array, counts_to_offsets, concat_ranges
from starmart.llm.frames import (
    select_id_and_text,
    id_column,
    materialize_for_join,
    map_text_batches,
    text_column,
)
from starmart.llm.string_tiling import greedy_tiles
from starmart.llm.words import shingle_hashes, split_at_punctuation
from starmart.sources.scratch import materialize, materialize_with_metric, stores_result

# Cells are 64 bits each, which caps the Bloom filter at 32 MiB.
MAX_FILTER_CELLS = 2**22

# Offsets of the 6-bit fields in a seed's hash that select the bits to set in its filter cell.
_BIT_SHIFTS = (32, 38, 44, 50)
_TILES_TYPE = "array<struct<item_start long, doc_start long, length long>>"


@stores_result
def benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose ``coverage`` is at least ``min_coverage``.

    Coverage is the fraction of the item's words that fall in ``tiles``: matching runs of at least
    ``min_match`` words, each with an ``item_start`` and ``doc_start`` (zero-based word offsets) and
    a ``length``. Texts that are null, empty or shorter than ``min_match`` words never match. Rows
    of both tables are compared independently, so null and duplicate ids pass through unchanged.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items, seed_count = materialize_with_metric(
        _prepare_benchmark_items(benchmark, min_match), "items", F.sum(size("seeds"))
    )
    item_seeds = items.select(
        "item", size("item_words").alias("size"), explode("seeds").alias("seed")
    )
    bloom_filter = _build_bloom_filter(item_seeds, seed_count)
    excerpts = materialize(
        _extract_candidate_excerpts(documents, bloom_filter, min_match), "excerpts"
    )

    # Upper bound: each occurrence of a shared seed in the item covers at most ``min_match`` words.
    candidates = (
        excerpts.select("excerpt", explode(array_distinct("seeds")).alias("seed"))
        .join(item_seeds.groupBy("seed", "item", "size").count(), "seed")
        .groupBy("excerpt", "item", "size")
        .agg((F.sum("count") * min_match).alias("reach"))
        .where(col("reach") / col("size") >= min_coverage)
    )
    tiled = _with_tiles(
        candidates.join(excerpts, "excerpt").join(items, "item"), min_match
    )
    covered_words = aggregate(
        "tiles.length", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return tiled.select(
        "doc_id", "item_id", (covered_words / col("size")).alias("coverage"), "tiles"
    ).where(col("coverage") >= min_coverage)


def flag_contaminated(documents: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items`` matched and top overlap.

    The top overlap has the highest ``coverage``, with ties broken by the lowest ``item_id``; both
    are null for a clean document. Rows with the same id, including null, get the same result.
    """
    top_overlap = F.min(struct((-col("coverage")).alias("shortfall"), "item_id"))
    overlap_stats = overlaps.groupBy(col("doc_id").alias("flagged_id")).agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("coverage").alias("coverage"),
        top_overlap["item_id"].alias("item_id"),
    )
    return (
        documents.select(id_column("doc_id"))
        .join(overlap_stats, _flagged_join_condition(), "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "coverage",
            "item_id",
        )
    )


def drop_contaminated(documents: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    flagged_ids, _ = materialize_for_join(
        overlaps.select("doc_id").distinct().toDF("flagged_id"), "flagged"
    )
    rows = documents.select(struct("*").alias("row"), id_column("doc_id"))
    return rows.join(flagged_ids, _flagged_join_condition(), "left_anti").select(
        "row.*"
    )


def _flagged_join_condition() -> Column:
    return col("doc_id").eqNullSafe(col("flagged_id"))


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        words = split_at_punctuation(batch["text"])
        hashes = words.hashes()
        seeds, seed_counts = shingle_hashes(hashes, words.counts, min_match)
        return {
            "item_id": batch["item_id"],
            "item_words": list_array(hashes.view(np.int64), words.counts),
            "seeds": list_array(seeds.view(np.int64), seed_counts),
        }

    texts = benchmark.select(id_column("item_id"), text_column("text"))
    items = map_text_batches(
        texts, tokenize_batch, "item_id long, item_words array<long>, seeds array<long>"
    )
    return items.withColumn("item", monotonically_increasing_id())


def _build_bloom_filter(seeds: DataFrame, count: int) -> np.ndarray:
    """Build a blocked Bloom filter: each ``seed`` sets bits in the cell indexed by its low bits."""
    cells = np.zeros(min(2 ** count.bit_length(), MAX_FILTER_CELLS), np.int64)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in _BIT_SHIFTS
    )
    cell_masks = (
        seeds.groupBy(pmod("seed", lit(len(cells))).alias("cell"))
        .agg(bit_or(expr(mask_expr)).alias("bits"))
        .toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells


def _extract_candidate_excerpts(
    documents: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Return the matching seeds, words and word positions of each document with a filter hit."""
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_excerpts(batch: pa.RecordBatch) -> dict:
        words = split_at_punctuation(batch["text"])
        hashes = words.hashes()
        word_offsets = counts_to_offsets(words.counts)
        seeds, seed_counts = shingle_hashes(hashes, words.counts, min_match)
        seeds = seeds.view(np.int64)
        seed_offsets = counts_to_offsets(seed_counts)

        cells = broadcast_filter.value[seeds & (len(broadcast_filter.value) - 1)]
        is_hit = np.ones(len(seeds), np.int64)
        for shift in _BIT_SHIFTS:
            is_hit &= cells >> (seeds >> shift & 63)
        hits = np.flatnonzero(is_hit)

        hit_rows = seed_offsets.searchsorted(hits, side="right") - 1
        starts = hits - seed_offsets[hit_rows] + word_offsets[hit_rows]
        word_indices = np.unique(concat_ranges(starts, np.full(len(starts), min_match)))
        rows, hit_counts = np.unique(hit_rows, return_counts=True)
        counts = np.diff(word_indices.searchsorted(word_offsets))[rows]
        return {
            "doc_id": batch["doc_id"].take(rows),
            "seeds": list_array(seeds[hits], hit_counts),
            "doc_words": list_array(hashes[word_indices].view(np.int64), counts),
            "places": list_array(
                word_indices - np.repeat(word_offsets[rows], counts), counts
            ),
        }

    schema = "doc_id long, seeds array<long>, doc_words array<long>, places array<long>"
    excerpts = map_text_batches(select_id_and_text(documents), extract_excerpts, schema)
    return excerpts.withColumn("excerpt", monotonically_increasing_id())


def _with_tiles(pairs: DataFrame, min_match: int) -> DataFrame:
    passthrough_cols = ["doc_id", "item_id", "size"]
    input_cols = ["item_words", "doc_words", "places"]
    tiles_type = to_arrow_type(DataType.fromDDL(_TILES_TYPE))

    def find_tiles(
        item_words: list[int], doc_words: list[int], positions: list[int]
    ) -> list[tuple]:
        tokens, doc_positions = [], []
        for word, position in zip(doc_words, positions):
            if doc_positions and position > doc_positions[-1] + 1:
                tokens.append(None)
                doc_positions.append(None)
            tokens.append(word)
            doc_positions.append(position)
        tiles = greedy_tiles(item_words, tokens, min_match)
        return sorted(
            (start, doc_positions[offset], length) for start, offset, length in tiles
        )

    def append_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*batch.select(input_cols).columns)
            tiles = [find_tiles(*(value.as_py() for value in row)) for row in rows]
            yield batch.select(passthrough_cols).append_column(
                "tiles", pa.array(tiles, tiles_type)
            )

    schema = f"doc_id long, item_id long, size int, tiles {_TILES_TYPE}"
    return pairs.select(*passthrough_cols, *input_cols).mapInArrow(append_tiles, schema)
