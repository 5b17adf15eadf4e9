"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

Tokens = Sequence[int | None]

_INITIAL_SEARCH_LENGTH = 16
_BASE = 1_000_003
_MODULUS = 2**61 - 1


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(pattern: Tokens, text: Tokens, min_match: int) -> list[Tile]:
    """Find non-overlapping matches of at least ``min_match`` tokens, longest first.

    Ties are broken by the earliest position in the pattern, then in the text.
    ``None`` never matches.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    search_length = max(min_match, _INITIAL_SEARCH_LENGTH)
    while True:
        matches = _find_maximal_matches(pattern, text, search_length)
        matches = sorted(matches, key=lambda match: (-match.length, match))
        if not matches:
            if search_length == min_match:
                return tiles
            search_length = max(min_match, search_length // 2)

        max_occluded_length = 0
        for match in matches:
            # The rest of a partly occluded match may be longer than this one, so search again.
            if match.length < max_occluded_length:
                break
            pattern_slice = slice(
                match.pattern_start, match.pattern_start + match.length
            )
            text_slice = slice(match.text_start, match.text_start + match.length)
            if None in pattern[pattern_slice] or None in text[text_slice]:
                max_occluded_length = match.length
            else:
                pattern[pattern_slice] = text[text_slice] = [None] * match.length
                tiles.append(match)


def _find_maximal_matches(
    pattern: Tokens, text: Tokens, min_length: int
) -> Iterator[Tile]:
    def tokens_match(p: int, t: int) -> bool:
        in_bounds = 0 <= p < len(pattern) and 0 <= t < len(text)
        return in_bounds and pattern[p] is not None and pattern[p] == text[t]

    starts_by_hash = defaultdict(list)
    for start, hash_value in _rolling_hashes(pattern, min_length):
        starts_by_hash[hash_value].append(start)
    for text_start, hash_value in _rolling_hashes(text, min_length):
        for start in starts_by_hash.get(hash_value, ()):
            if not tokens_match(start - 1, text_start - 1):
                length = 0
                while tokens_match(start + length, text_start + length):
                    length += 1
                if length >= min_length:
                    yield Tile(start, text_start, length)


def _rolling_hashes(tokens: Tokens, window_size: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of each window of ``window_size`` unmarked tokens."""
    base_power = pow(_BASE, window_size, _MODULUS)
    hash_value = 0
    run_length = 0
    for index, token in enumerate(tokens):
        if token is None:
            hash_value = run_length = 0
            continue
        hash_value = hash_value * _BASE + token
        run_length = run_length + 1
        if run_length > window_size:
            hash_value -= tokens[index - window_size] * base_power
        hash_value %= _MODULUS
        if run_length >= window_size:
            yield index - window_size + 1, hash_value
