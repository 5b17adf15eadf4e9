"""Test greedy string tiling against a brute-force reference, and decontamination on synthetic data."""

import random
from itertools import product, takewhile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import decontamination
from starmart.llm.decontamination import (
    benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from starmart.llm.string_tiling import greedy_tiles
from tests.llm.support import (
    index_by_id,
    create_documents,
    generate_text,
    generate_words,
    with_clashing_columns,
    create_documents_with_ids,
)
from tests.support import collect_multiset, create_dataframe

ITEM_SCHEMA = "item_id long, text string"
TOKENS = st.lists(st.sampled_from([0, 0, 0, 1, -2, None]), max_size=40)


def compute_reference_tiles(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern, text, tiles = list(pattern), list(text), []

    def match_at(p, t):
        pairs = takewhile(
            lambda pair: None is not pair[0] == pair[1], zip(pattern[p:], text[t:])
        )
        return p, t, len(list(pairs))

    while pattern and text:
        starts = product(range(len(pattern)), range(len(text)))
        p, t, length = max(
            (match_at(*start) for start in starts), key=lambda candidate: candidate[2]
        )
        if length < min_match:
            break
        pattern[p : p + length] = text[t : t + length] = [None] * length
        tiles.append((p, t, length))
    return tiles


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiles_match_reference_implementation(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == compute_reference_tiles(
        pattern, text, min_match
    )


@pytest.mark.parametrize("filter_cells", [1, 2**22])
def test_seeding_and_prefiltering_have_no_false_negatives(
    spark, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(0)
    texts = [rng.choices("abcde", k=rng.randint(0, 60)) for _ in range(50)]
    items = [rng.choices("abcde", k=rng.randint(1, 14)) for _ in range(12)]
    expected = {}
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        tiles = sorted(compute_reference_tiles(item, text, 3))
        if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.5:
            expected[doc_id, item_id] = (coverage, tiles)

    benchmark_df = create_dataframe(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    overlaps_df = benchmark_overlaps(
        create_documents(spark, map(" ".join, texts)), benchmark_df, min_match=3
    )
    assert expected and {row[:2]: row[2:] for row in overlaps_df.collect()} == expected


def test_detects_reordered_and_reformatted_passages(spark):
    rng = random.Random(1)
    item = generate_words(rng, 30)
    passages = [" ".join(item[start : start + 6]) for start in range(0, 30, 6)]
    texts = [
        f"{generate_text(rng, 150_000)} {', '.join(item).title()}!".replace(
            "Ssu", "ßu"
        ),
        f" {generate_text(rng, 20)}\n".join(reversed(passages)),
        " — ".join(passages[:3]),
        " ".join(passages[:2] * 50),
        generate_text(rng, 500),
    ]
    corpus_df = create_documents(spark, texts)
    overlaps_df = benchmark_overlaps(
        corpus_df, create_dataframe(spark, [(7, " ".join(item))], ITEM_SCHEMA)
    )
    flagged = index_by_id(flag_contaminated(corpus_df, overlaps_df))
    assert [flagged[n].coverage for n in range(5)] == [1, 1, 0.6, None, None]
    assert set(index_by_id(drop_contaminated(corpus_df, overlaps_df))) == {3, 4}


def test_handles_edge_case_rows(spark):
    leaked_text = "one two three four five"
    rows = [
        (1, None),
        (2, ""),
        (3, "one two"),
        (None, leaked_text),
        (4, leaked_text),
        (4, leaked_text),
    ]
    corpus_df = with_clashing_columns(
        create_documents_with_ids(spark, rows), "item_id", "row", "flagged_id", "seed"
    )
    items = [
        (None, None),
        (1, ""),
        (2, "one two"),
        (9, leaked_text),
        (8, leaked_text),
        (8, leaked_text),
    ]
    benchmark_df = with_clashing_columns(
        create_dataframe(spark, items, ITEM_SCHEMA), "doc_id", "item"
    )
    overlaps_df = benchmark_overlaps(corpus_df, benchmark_df)
    clean_rows = [(doc_id, False, 0, None, None) for doc_id in (1, 2, 3)]
    contaminated_rows = [(doc_id, True, 2, 1.0, 8) for doc_id in (None, 4, 4)]
    assert collect_multiset(
        flag_contaminated(corpus_df, overlaps_df)
    ) == collect_multiset(clean_rows + contaminated_rows)
    assert collect_multiset(
        drop_contaminated(corpus_df, overlaps_df)
    ) == collect_multiset(corpus_df.filter("doc_id < 4"))
    assert (
        benchmark_overlaps(corpus_df, create_dataframe(spark, [], ITEM_SCHEMA)).count()
        == 0
    )
    assert benchmark_overlaps(create_documents(spark, []), benchmark_df).count() == 0
