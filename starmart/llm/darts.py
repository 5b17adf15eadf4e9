"""DartMinHash signatures and exact similarity for texts represented as weighted shingle sets.

A shingle that occurs n times has weight ``1 + ln n``, so repetition counts but a heavily repeated
phrase cannot dominate a text. Similarity is the weighted Jaccard index: the sum of the minimum
weights divided by the sum of the maximum weights.
"""

from dataclasses import dataclass
from math import exp, factorial, log

import numpy as np
import pyarrow.compute as pc

from starmart.llm.arrays import (
    nth_hash,
    concat_ranges,
    counts_to_row_indices,
    run_length_encode,
)
from starmart.llm.tiles import intersection_weights
from starmart.llm.words import Texts, shingle_hashes, split_at_spaces

_ROW_INDEX_BITS = 16
_FRACTION_BITS = 24

# Inverse CDF lookup table that maps a uniform 16-bit value to a Poisson(1) sample.
_POISSON_COUNT_TABLE = np.searchsorted(
    np.cumsum([exp(-1) / factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of up to 65,536 texts, with their row indices and occurrence counts."""

    shingles: np.ndarray
    rows: np.ndarray
    occurrences: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> "ShingleSets":
        """Build shingles of ``width`` lowercased words. A shorter text yields a single shingle."""
        words = split_at_spaces(pc.utf8_lower(texts))
        hashes, counts = shingle_hashes(words.hashes(), words.counts, width, at_least=1)
        rows = counts_to_row_indices(counts).astype(np.uint64)
        keys, occurrences = run_length_encode(
            np.sort(rows << (64 - _ROW_INDEX_BITS) | hashes >> _ROW_INDEX_BITS)
        )
        return cls(
            keys << _ROW_INDEX_BITS,
            (keys >> (64 - _ROW_INDEX_BITS)).view(np.int64),
            occurrences,
        )

    def weights(self) -> np.ndarray:
        return 1 + np.log(self.occurrences)

    def similarities(self) -> np.ndarray:
        """Return the weighted Jaccard similarity of every pair of distinct rows."""
        # Treat the nth occurrence of a shingle as a separate element with its marginal weight.
        # The elements two rows share then sum to the minimum of their weights for that shingle.
        ordinals = concat_ranges(1, self.occurrences)
        increments = np.where(
            ordinals == 1, 1, np.log(ordinals / np.maximum(ordinals - 1, 1))
        )
        elements = nth_hash(np.repeat(self.shingles, self.occurrences), ordinals)
        counts = np.bincount(self.rows, self.occurrences).astype(np.int64)
        intersection = intersection_weights(elements, increments, counts)
        row_weights = np.bincount(self.rows, self.weights())
        return intersection / (row_weights[:, None] + row_weights - intersection)

    def signatures(self, length: int) -> np.ndarray:
        """Compute a signature of ``length`` 16-bit values for each row.

        Two rows collide in each slot with probability equal to their similarity. A shingle's hash
        alone determines an infinite sequence of darts: random (weight, rank) points. A dart hits a
        row if it falls below the row's weight for that shingle. Each dart maps to one signature
        slot, which keeps the lowest-ranked hit. About ``length * ln(length)`` darts fill all slots,
        regardless of the row's shingle count (Christiani, "DartMinHash: fast sketching for weighted
        sets", 2020).
        """
        weights = self.weights()
        row_weights = np.bincount(self.rows, weights)
        rank_steps = np.ceil(length * (log(length) + 1.5) / row_weights).astype(
            np.int64
        )
        empty_slot = np.iinfo(np.uint64).max
        min_darts = np.full((len(row_weights), length), empty_slot)

        iteration, pending = 0, np.arange(len(weights))
        while len(pending):
            # Region r spans the weights from 2**r - 1 to 2**(r + 1) - 1.
            region, active = 0, pending
            while len(active):
                rows = self.rows[active]
                shingle_idx, slots, darts = _generate_darts(
                    self.shingles[active],
                    weights[active],
                    region,
                    iteration,
                    rank_steps[rows],
                )
                slots = (slots * length >> _FRACTION_BITS).view(np.int64)
                np.minimum.at(
                    min_darts.reshape(-1), rows[shingle_idx] * length + slots, darts
                )
                region += 1
                active = active[weights[active] > 2**region - 1]
            iteration += 1
            pending = np.flatnonzero((min_darts == empty_slot).any(axis=1)[self.rows])
        return min_darts.astype(np.uint16)


def _generate_darts(
    shingles: np.ndarray,
    weights: np.ndarray,
    region: int,
    iteration: int,
    rank_steps: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate the dart hits in one weight region for one iteration.

    Ranks range from ``iteration * rank_steps`` to ``(iteration + 1) * rank_steps``. The region is
    split along the rank axis into unit-area cells. For each hit, returns the shingle index, a
    24-bit random value that selects its slot, and its rank packed with a 16-bit fingerprint.
    """
    cell_counts = rank_steps << region
    shingle_idx = counts_to_row_indices(cell_counts)
    cell_ranks = concat_ranges(iteration * cell_counts, cell_counts)
    cell_hashes = nth_hash(shingles[shingle_idx] + region, cell_ranks)

    dart_counts = _POISSON_COUNT_TABLE[(cell_hashes >> 48).view(np.int64)]
    cell_idx = counts_to_row_indices(dart_counts)
    darts = nth_hash(cell_hashes[cell_idx], concat_ranges(0, dart_counts))
    if region:
        dart_weights = 2**region * (1 + (darts & 0xFFFF) / 2**16) - 1
        is_hit = dart_weights < weights[shingle_idx[cell_idx]]
        cell_idx, darts = cell_idx[is_hit], darts[is_hit]

    ranks = (
        cell_ranks[cell_idx].view(np.uint64) << _FRACTION_BITS | darts >> 40
    ) >> region
    return shingle_idx[cell_idx], darts >> 16 & 0xFFFFFF, ranks << 16 | darts & 0xFFFF
