"""Test token counts against plain Python, and model probabilities on held-out synthetic text."""

import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest

from starmart.llm.language_model import score_documents, train_language_model
from starmart.llm.log_bilinear import LogBilinear
from tests.llm.support import (
    index_by_id,
    create_documents,
    generate_words,
    with_clashing_columns,
    create_documents_with_ids,
)
from tests.support import collect_multiset

WORD_CYCLE = generate_words(random.Random(0), 30)


def generate_ordered_text(rng: random.Random) -> str:
    """Generate text in ``WORD_CYCLE`` order, with about 5% of the words replaced by noise."""
    start = rng.randrange(len(WORD_CYCLE))
    words = (WORD_CYCLE * 5)[start : start + rng.randint(20, 100)]
    noise_words = [*generate_words(rng, 2), "ÉA\xa0b", "x" * 100]
    return " \t".join(
        rng.choice(noise_words) if rng.random() < 0.05 else word for word in words
    )


def tokens_of(text: str) -> list[bytes | None]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()), None]


@pytest.fixture(scope="module")
def training_texts() -> list[str]:
    rng = random.Random(1)
    return [generate_ordered_text(rng) for _ in range(2_500)]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    corpus_df = create_documents(spark, training_texts).repartition(2)
    return train_language_model(corpus_df, shortlist=25, classes=40)


def test_next_symbol_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    prior = np.arange(1, 9) / 36
    network = LogBilinear(prior, width=4, context=2)
    network.train(np.tile(np.arange(1, 8), 9_000), np.full(900, 70), rng)
    sequences = np.array([[3, 4, symbol] for symbol in range(8)]).ravel()
    probabilities = np.exp(
        network.log_probabilities(sequences, np.full(8, 3)).reshape(8, 4)[:, 2]
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)
    assert probabilities[5] > 0.8


@pytest.mark.parametrize("max_broadcast_words", [0, 40, 10**6])
def test_counts_are_exact_regardless_of_broadcast_limit(
    spark, model, training_texts, max_broadcast_words
):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    rng = random.Random(2)
    texts = [
        *training_texts[:20],
        *(generate_ordered_text(rng).upper() for _ in range(20)),
    ]
    scored = index_by_id(
        score_documents(create_documents(spark, texts), model, max_broadcast_words)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, tokens in enumerate(map(tokens_of, texts)):
        base_score = sum(
            log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        num_known = sum(token in counts for token in tokens)
        assert scored[doc_id][1:4] == (
            len(tokens),
            num_known,
            pytest.approx(base_score),
        )


def test_held_out_text_scores_above_unigram_baseline_unless_shuffled(spark, model):
    rng = random.Random(3)
    words = " ".join(generate_ordered_text(rng) for _ in range(5)).split(" \t")
    texts = [" ".join(words), " ".join(rng.sample(words, len(words)))]
    scored = index_by_id(score_documents(create_documents(spark, texts), model))
    assert scored[0].base_score == pytest.approx(scored[1].base_score)
    assert 0 > scored[0].score > 0.6 * scored[0].base_score
    assert scored[1].score < scored[1].base_score


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "a b " * 150_000),
        (4, "c"),
        (4, "c"),
    ]
    input_df = with_clashing_columns(
        create_documents_with_ids(spark, rows), "word", "count", "score", "row"
    )
    model = train_language_model(input_df)
    scored_df = score_documents(input_df, model).filter(
        "score < 0 AND n_known = n_tokens"
    )
    expected = [(1, 1), (2, 1), (None, 3), (3, 300_001), (4, 2), (4, 2)]
    assert collect_multiset(scored_df.select("doc_id", "n_tokens")) == collect_multiset(
        expected
    )
    assert score_documents(create_documents(spark, []), model).count() == 0


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = train_language_model(create_documents(spark, []), classes=9)
    (row,) = score_documents(create_documents(spark, ["a b"]), model).collect()
    assert tuple(row) == (0, 3, 0, pytest.approx(0), pytest.approx(-3))
