"""Locality-sensitive filters for unit vectors, built from random product codes.

A filter is a spherical cap: the vectors whose inner product with its direction meets a threshold.
Similar vectors share many caps. The directions of a code are all concatenations of one codeword per
block. There are millions of them, but the ones a vector matches can be enumerated from just its
inner products with the codewords (Becker, Ducas, Gama and Laarhoven, "New directions in nearest
neighbor searching with applications to lattice sieving", 2016).
"""

from dataclasses import dataclass

import numpy as np

from starmart.llm.arrays import (
    nth_hash,
    counts_to_offsets,
    concat_ranges,
    counts_to_row_indices,
)


@dataclass(frozen=True)
class SphericalCapFilters:
    """Parameters for ``codes`` independent codes, each with ``codewords ** blocks`` directions.

    Caps are sized so that a vector matches ``caps_per_code`` caps per code on average. More codes
    improve recall; more blocks or codewords reduce the false positives in each cap.
    """

    codes: int = 16
    blocks: int = 3
    codewords: int = 512
    block_width: int = 24
    caps_per_code: float = 3
    seed: int = 0

    def threshold(self) -> float:
        """Return the inner product at which a cap covers the target fraction of the sphere."""
        cosines = np.linspace(1, -1, 20_001)[1:-1]
        cap_areas = np.cumsum(
            (1 - cosines**2) ** ((self.blocks * self.block_width - 3) / 2)
        )
        target_fraction = self.caps_per_code / self.codewords**self.blocks
        return float(np.interp(target_fraction, cap_areas / cap_areas[-1], cosines))


class Decoder:
    """Finds the matching filters for vectors of a given dimension."""

    def __init__(self, filters: SphericalCapFilters, dimension: int):
        rng = np.random.default_rng([filters.seed, dimension])
        code_dim = filters.blocks * filters.block_width
        bases = rng.normal(
            size=(filters.codes, max(code_dim, dimension), min(code_dim, dimension))
        )
        bases = np.linalg.qr(bases).Q.astype(np.float32)
        self._rotations = bases if dimension >= code_dim else bases.transpose(0, 2, 1)
        shape = (filters.codes, filters.blocks, filters.block_width, filters.codewords)
        codewords = rng.normal(size=shape).astype(np.float32)
        self._codewords = codewords / np.linalg.norm(codewords, axis=2, keepdims=True)
        self._salts = rng.integers(2**63, size=filters.codes, dtype=np.uint64)
        self._needed = filters.threshold() * filters.blocks

    def filters_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and 64-bit filter id of every match, as parallel arrays."""
        matches = []
        for rotation, codewords, salt in zip(
            self._rotations, self._codewords, self._salts
        ):
            rotated = vectors.astype(np.float32) @ rotation
            blocks = rotated.reshape(len(vectors), len(codewords), -1).transpose(
                1, 0, 2
            )
            # Normalize each block, like the codewords, to balance the number of matches per vector.
            blocks = blocks / np.maximum(
                np.linalg.norm(blocks, axis=2, keepdims=True), 1e-20
            )
            rows, directions = list_decode(blocks @ codewords, self._needed)
            matches.append((rows, nth_hash(salt, directions).view(np.int64)))
        return tuple(map(np.concatenate, zip(*matches)))


def list_decode(products: np.ndarray, min_sum: float) -> tuple[np.ndarray, np.ndarray]:
    """Find all combinations of one codeword per block whose products sum to at least ``min_sum``.

    ``products`` is indexed by ``[block, row, codeword]``. Returns the row index of each combination
    and its codewords, encoded as the digits of one integer. A row that cannot reach ``min_sum``
    falls back to its best combination. Partial combinations are pruned unless the best codewords of
    the remaining blocks would complete them, so the cost scales with the output size.
    """
    _, row_count, base = products.shape
    max_products = products.max(axis=2)
    max_slack = np.maximum(max_products.sum(axis=0) - min_sum, 0)

    rows = np.arange(row_count)
    directions = np.zeros(row_count, np.int64)
    slack = max_slack
    for block, block_max in zip(products, max_products):
        feasible_indices = np.flatnonzero(block >= (block_max - max_slack)[:, None])
        candidate_rows, candidate_codewords = np.divmod(feasible_indices, base)
        costs = block_max[candidate_rows] - block[candidate_rows, candidate_codewords]
        counts = np.bincount(candidate_rows, minlength=row_count)

        prefix_idx = counts_to_row_indices(counts[rows])
        candidate_idx = concat_ranges(counts_to_offsets(counts)[rows], counts[rows])
        within_slack = costs[candidate_idx] <= slack[prefix_idx]
        prefix_idx = prefix_idx[within_slack]
        candidate_idx = candidate_idx[within_slack]
        rows = rows[prefix_idx]
        slack = slack[prefix_idx] - costs[candidate_idx]
        directions = directions[prefix_idx] * base + candidate_codewords[candidate_idx]
    return rows, directions
