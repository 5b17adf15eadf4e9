"""Test encoding against the tokenizers library, planning against brute force, and a round trip."""

import json
import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.packing import (
    ID_TYPE,
    assemble,
    chunk_documents,
    solve_subset_sum,
    pack,
    plan_sequences,
)
from starmart.llm.tokens import Encoder, Vocabulary
from starmart.sources.scratch import materialize
from tests.llm.support import (
    create_documents,
    generate_text,
    with_clashing_columns,
    create_documents_with_ids,
)
from tests.support import collect_multiset, create_dataframe

FRAGMENTS = [*" \n\t\xa0 \x1c'.1aé語😀", "  ", "'s", " the", "ing", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5
)
LENGTH_COUNTS = st.dictionaries(st.integers(1, 40), st.integers(1, 5), max_size=5)
hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


@pytest.fixture(scope="module")
def vocabulary(tokenizer) -> Vocabulary:
    return Vocabulary.from_json(tokenizer.to_str())


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary)


@hypothesis_settings
@given(texts=TEXTS)
def test_token_ids_match_tokenizers_library(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    token_ids, counts = encoder.encode(pa.array(texts))
    assert (token_ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_token_ids_match_for_long_whitespace_runs_and_words(tokenizer, encoder):
    texts = [f"a{' ' * 1_200_000}b", "\n" * 1_200_000, "a" * 300_000]
    texts += [
        f"{affix}{fragment * 1001}{affix}"
        for affix, fragment in product(FRAGMENTS, repeat=2)
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    token_ids, counts = encoder.encode(pa.array(texts))
    assert counts.tolist() == list(map(len, expected))
    assert np.array_equal(token_ids, np.concatenate(expected))


def test_rejects_unsupported_tokenizer(tokenizer):
    lowercase_config = json.loads(tokenizer.to_str()) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        Vocabulary.from_json(json.dumps(lowercase_config))


@hypothesis_settings
@given(LENGTH_COUNTS, st.integers(0, 80))
def test_subset_sum_matches_brute_force_optimum(length_counts, capacity):
    candidates = product(
        *(
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        )
    )
    solution = solve_subset_sum(length_counts, capacity)
    assert solution <= Counter(length_counts)
    assert sum(solution.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


def test_plan_for_billions_of_chunks_is_compact_with_high_utilization():
    rng = random.Random(0)
    length_counts = {
        length: rng.randrange(10**10 // (length + 200)) for length in range(1, 2049)
    }
    plan = list(plan_sequences(length_counts, 2048))
    planned_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 2048
        planned_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert planned_counts == Counter(length_counts) and len(plan) < 5_000
    total_tokens = sum(length * count for length, count in length_counts.items())
    assert total_tokens > 0.9999 * 2048 * sum(repeats for _, repeats in plan)


def test_documents_round_trip_through_packed_sequences(spark, tokenizer, vocabulary):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(0, 40)) for _ in range(200)] + [
        "same length"
    ] * 100
    chunks_df = materialize(
        chunk_documents(create_documents(spark, texts), vocabulary, 1, 64), "pieces"
    )
    packed_df = pack(chunks_df, 64)
    sequences = {
        row.sequence_id: row for row in assemble(packed_df, 50_256, 64).collect()
    }
    token_ids = np.array(
        [np.frombuffer(sequences[n].ids, ID_TYPE) for n in range(len(sequences))]
    )
    assert token_ids.shape[1] == 64 and (token_ids == 50_256).mean() < 0.02

    tokens_by_doc = defaultdict(list)
    offsets = defaultdict(list)
    for chunk in packed_df.orderBy("start").collect():
        tokens_by_doc[chunk.doc_id] += token_ids[chunk.sequence_id, chunk.offset :][
            : chunk.length
        ].tolist()
        offsets[chunk.sequence_id].append(chunk.offset)
    for doc_id, text in enumerate(texts):
        assert tokens_by_doc[doc_id] == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]
    for sequence_id, sequence in sequences.items():
        assert sorted(offsets[sequence_id]) == [0, *accumulate(sequence.lengths[:-1])]
    assert collect_multiset(pack(chunks_df.repartition(7), 64)) == collect_multiset(
        packed_df
    )


def test_handles_edge_case_rows(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, " a" * 2047),
        (3, " a" * 300_000),
        (4, " a"),
        (4, " a"),
    ]
    docs_df = with_clashing_columns(
        create_documents_with_ids(spark, rows), "length", "start", "ids"
    )
    chunks_df = materialize(
        chunk_documents(docs_df, vocabulary, 1).drop("ids"), "pieces"
    )
    packed_df = pack(with_clashing_columns(chunks_df, "offset", "rank", "piece"))
    lengths_df = packed_df.groupBy("doc_id", "rank").sum("length").drop("rank")
    assert collect_multiset(lengths_df) == collect_multiset(
        [(1, 1), (2, 1), (None, 2048), (3, 300_001), (4, 4)]
    )
    assert (
        len(collect_multiset(packed_df.select("sequence_id", "offset")))
        == chunks_df.count()
    )
    assert (
        pack(chunk_documents(create_documents(spark, []), vocabulary, 1)).count() == 0
    )


def test_pack_rejects_oversized_and_null_length_chunks(spark):
    rows = [(1, 0, 9), (2, 0, None), (3, 0, 8)]
    chunks_df = create_dataframe(spark, rows, "doc_id long, start long, length long")
    with pytest.raises(ValueError, match="2 pieces"):
        pack(chunks_df, capacity=8)
