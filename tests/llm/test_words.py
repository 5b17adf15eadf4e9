"""Test vectorized word splitting and hashing against per-text regular expressions."""

import re

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.frames import split_batches
from starmart.llm.words import shingle_hashes, split_at_punctuation, split_at_spaces

TEXTS = st.lists(st.text("aAb1 \t\n\x0b\x00.,_é—É\xa0語。", max_size=40), max_size=6)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_at_spaces(pa.array(["skipped", *texts]).slice(1))
    expected = [re.findall("[^ \t-\r]+", text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == sum(expected, [])


@hypothesis_settings
@given(TEXTS)
def test_splits_words_on_unicode_punctuation(texts):
    words = split_at_punctuation(pa.array(texts, pa.string()))
    expected = [regex.findall(r"[\p{L}\p{N}]+", text.lower()) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == sum(expected, [])


@hypothesis_settings
@given(TEXTS)
def test_hashes_match_iff_shingles_are_equal(texts):
    words = split_at_spaces(pa.array(texts, pa.string()))
    hashes, _ = shingle_hashes(words.hashes(), words.counts, 3, at_least=1)
    token_lists = [re.findall("[^ \t-\r]+", text) for text in texts]
    shingles = [
        tuple(tokens[n : n + 3])
        for tokens in token_lists
        for n in range(max(len(tokens) - 2, 1))
    ]
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * index + "y" + "x" * (40 - index) for index in range(41)]
    variants += [
        "x" * length + "\0" * zeros for length in (7, 8, 9, 16) for zeros in (0, 1)
    ]
    assert len(set(split_at_spaces(pa.array(variants * 2)).hashes())) == len(variants)


def test_split_batches_preserves_every_row():
    texts = ["", "x" * 100_000, *["short"] * 50]
    batches = list(split_batches([pa.record_batch({"text": texts})], size=10_000))
    assert len(batches) > 5
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
