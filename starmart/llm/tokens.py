"""Batch tokenization with a byte-level BPE loaded from ``tokenizer.json``."""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken

from starmart.llm.arrays import (
    binary_array,
    binary_values,
    counts_to_offsets,
    concat_ranges,
)

# Pre-tokenization pattern that a byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that a byte-level vocabulary represents by their own Latin-1 character.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Matches the pre-token that SPLIT_PATTERN produces for a long whitespace run. Unlike Python, that
# pattern does not treat U+001C to U+001F as whitespace.
_LONG_WHITESPACE_RUN = re.compile(
    r"((?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{1000,}(?![\S\x1c-\x1f]))"
)


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to token id. The ids also serve as merge ranks."""

    ids: dict[bytes, int]

    @classmethod
    def from_json(cls, tokenizer_json: str) -> "Vocabulary":
        """Parse a tokenizer serialized by the ``tokenizers`` library.

        Raises:
            ValueError: If it is not a plain byte-level BPE with ids in merge order.
        """
        tokenizer = json.loads(tokenizer_json)
        if not _is_plain_byte_bpe(tokenizer):
            raise ValueError("The tokenizer is not a plain byte-level BPE")
        remapped_bytes = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
        byte_decoder = dict(enumerate(remapped_bytes, 256))
        special_ids = {token["id"] for token in tokenizer["added_tokens"]}
        return cls(
            {
                token.translate(byte_decoder).encode("latin-1"): token_id
                for token, token_id in tokenizer["model"]["vocab"].items()
                if token_id not in special_ids
            }
        )


class Encoder:
    """BPE encoder that produces the same ids as the ``tokenizers`` library, many times faster.

    Each distinct word in a batch is encoded only once. Special token strings are treated as
    ordinary text, so a document cannot inject a special token.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._ids = ids = vocabulary.ids
        self._bpe = self._merger(SPLIT_PATTERN)
        self._token_bytes = np.zeros(max(ids.values()) + 1, np.int32)
        self._token_bytes[list(ids.values())] = list(map(len, ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        data, text_offsets = binary_values(texts)
        # Splitting between a visible character and a following space is safe: no token spans both.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _ends_visible_character(data)[:-1] & (data[1:] == ord(" "))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = binary_array(data, word_offsets).dictionary_encode()
        ids, starts, counts = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        counts = counts[word_indices]
        text_counts = np.diff(
            counts_to_offsets(counts)[word_offsets.searchsorted(text_offsets)]
        )
        return ids[concat_ranges(starts[word_indices], counts)], text_counts

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each word's start offset and token count."""
        data, offsets = binary_values(words)
        # Words that can be concatenated without changing their tokens are encoded in one call.
        can_concat = (data[offsets[:-1]] == ord(" ")) & _ends_visible_character(data)[
            offsets[1:] - 1
        ]
        sizes = np.diff(offsets)
        texts = [
            data[np.repeat(can_concat, sizes)].tobytes(),
            *words.filter(~can_concat).to_pylist(),
        ]
        ids = np.concatenate(
            [part for text in texts for part in self._encode(text.decode())]
        )

        order = np.argsort(~can_concat, kind="stable")
        bounds = counts_to_offsets(self._token_bytes[ids]).searchsorted(
            counts_to_offsets(sizes[order])
        )
        starts, counts = np.empty((2, len(words)), np.int64)
        starts[order], counts[order] = bounds[:-1], np.diff(bounds)
        return ids, starts, counts

    def _encode(self, text: str) -> Iterator[np.ndarray]:
        """Yield the token ids of ``text`` in chunks.

        Long whitespace runs bypass the split pattern because they overflow the regex stack.
        """
        for index, part in enumerate(_LONG_WHITESPACE_RUN.split(text)):
            bpe = self._unsplit_bpe if index % 2 else self._bpe
            yield bpe.encode_to_numpy(part, disallowed_special=())

    @cached_property
    def _unsplit_bpe(self) -> tiktoken.Encoding:
        return self._merger("(?s).+")

    def _merger(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_level", pat_str=pattern, mergeable_ranks=self._ids, special_tokens={}
        )


def _ends_visible_character(data: np.ndarray) -> np.ndarray:
    """Flag bytes known to end a non-whitespace character (ASCII or U+00C0 to U+07FF only)."""
    is_end = (data > ord(" ")) & (data <= ord("~"))
    is_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return is_end


def _is_plain_byte_bpe(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel"):
        return False
    unsupported_options = (
        tokenizer.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(not token["special"] for token in tokenizer["added_tokens"]),
    )
    if any(unsupported_options):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merge_ids == sorted(set(merge_ids))
