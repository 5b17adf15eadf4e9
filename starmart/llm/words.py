"""Vectorized word splitting and hashing for batches of texts."""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    binary_values,
    nth_hash,
    counts_to_offsets,
    concat_ranges,
    counts_to_row_indices,
    mix64,
)

Texts = pa.Array | pa.ChunkedArray

# Letters, marks and numbers. The last entry covers all code points outside the Unicode BMP.
_IS_WORD_CHARACTER = np.array(
    [unicodedata.category(chr(code_point))[0] in "LMN" for code_point in range(2**16)]
    + [True]
)
_FIRST_BYTES_MASK = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """Word offsets and lengths in the UTF-8 buffer ``data``, with word ``counts`` per text."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def strings(self) -> pa.Array:
        return binary_array(
            self.data[self.in_word], counts_to_offsets(self.lengths)
        ).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = _uint64_windows(self.data)

        def read_blocks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return windows[starts] & _FIRST_BYTES_MASK[np.minimum(lengths, 8)]

        hashes = nth_hash(read_blocks(self.starts, self.lengths), self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = read_blocks(
            self.starts[indices] + offsets, self.lengths[indices] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            nth_hash(tail_blocks, -offsets), counts_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def stems(self, sizes: Iterable[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and prefix hashes per size (up to 8 bytes), skipping shorter words."""
        prefixes = _uint64_windows(self.data)[self.starts]
        for size in sizes:
            indices = np.flatnonzero(self.lengths >= size)
            yield indices, nth_hash(prefixes[indices] & _FIRST_BYTES_MASK[size], -size)


def split_at_spaces(texts: Texts) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, offsets = _with_trailing_spaces(texts)
    return _words_from_mask(
        data, offsets, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
    )


def split_at_punctuation(texts: Texts) -> Words:
    """Split texts into lowercase runs of letters and digits."""
    data, offsets = _with_trailing_spaces(pc.utf8_lower(texts))
    in_word = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )

    starts = np.flatnonzero(data >= 0xC0)
    byte1, byte2, byte3 = (data[starts + i].astype(np.int32) for i in range(3))
    sizes = 2 + (byte1 >= 0xE0) + (byte1 >= 0xF0)
    leading_bits = (byte1 & 0x1F) << 6 | byte2 & 0x3F
    code_points = np.choose(
        sizes - 2, [leading_bits, leading_bits << 6 | byte3 & 0x3F, 2**16]
    )
    is_separator = ~_IS_WORD_CHARACTER[code_points]
    in_word[concat_ranges(starts[is_separator], sizes[is_separator])] = False
    return _words_from_mask(data, offsets, in_word)


def shingle_hashes(
    word_hashes: np.ndarray, counts: np.ndarray, width: int, at_least: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and the shingle count per text.

    With ``at_least=1``, a text with fewer words, even an empty one, produces a single shingle.
    """
    padded = np.zeros(len(word_hashes) + width * (len(counts) + 1), np.uint64)
    padded[np.arange(len(word_hashes)) + width * counts_to_row_indices(counts)] = (
        word_hashes
    )
    combined = np.zeros(len(padded) - width, np.uint64)
    for i in range(width):
        combined *= GOLDEN_GAMMA
        combined += padded[i : i - width]
    shingle_counts = np.maximum(counts - width + 1, at_least)
    text_starts = counts_to_offsets(counts + width)[:-1]
    return mix64(combined[concat_ranges(text_starts, shingle_counts)]), shingle_counts


def _with_trailing_spaces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes and offsets with a space appended to each text, so no word spans two texts."""
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    return binary_values(pc.binary_join_element_wise(texts, empty, space))


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> Words:
    bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = np.ascontiguousarray(bounds[::2])
    return Words(
        data,
        in_word,
        starts,
        bounds[1::2] - starts,
        np.diff(starts.searchsorted(offsets)),
    )
