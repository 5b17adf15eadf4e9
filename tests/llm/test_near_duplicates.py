"""Test MinHash signatures against exact similarity, and clusters against an all-pairs baseline."""

import random
from collections import Counter
from itertools import combinations
from math import log

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, least, lit

from starmart.llm import near_duplicates
from starmart.llm.darts import ShingleSets
from starmart.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from starmart.llm.tiles import TILE_KEYS, deal_into_tiles
from tests.llm.support import (
    create_documents,
    generate_text,
    generate_words,
    compute_component_ids,
    with_clashing_columns,
    create_documents_with_ids,
)
from tests.support import collect_multiset


def weights_of(text: str, width: int = 5) -> Counter:
    words = text.lower().split()
    shingles = (
        tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
    )
    return Counter(
        {shingle: 1 + log(count) for shingle, count in Counter(shingles).items()}
    )


def jaccard_similarity(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), generate_words(rng, num_edits))
    )
    return [replacements.get(index, word) for index, word in enumerate(words)]


def test_signature_match_rate_estimates_weighted_jaccard_similarity():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdefgh", range(1, 9), k=k))
        for k in (1, 3, 20, 25, 900, 4000)
    ]
    shingle_sets = ShingleSets.of(pa.array(texts), 2)
    signatures = shingle_sets.signatures(10_000)
    similarities = shingle_sets.similarities()
    for left, right in combinations(range(len(texts)), 2):
        expected = jaccard_similarity(
            weights_of(texts[left], 2), weights_of(texts[right], 2)
        )
        assert similarities[left, right] == pytest.approx(expected)
        assert (signatures[left] == signatures[right]).mean() == pytest.approx(
            expected, abs=0.02
        )
    assert (
        ShingleSets.of(pa.array(texts[2:3]), 2).signatures(10_000) == signatures[2]
    ).all()


@pytest.mark.parametrize(
    "settings", [MinHashSettings(), MinHashSettings(party_bytes=12_000, block_rows=7)]
)
def test_duplicate_classes_match_all_pairs_baseline(spark, settings):
    rng = random.Random(1)
    base, passage, chain = (generate_words(rng, 120) for _ in range(3))
    texts = [
        replace_random_words(rng, base, rng.choice([1, 2, 2, 3])) for _ in range(60)
    ]
    texts += [passage + generate_words(rng, rng.randint(8, 60)) for _ in range(40)]
    texts += [chain := replace_random_words(rng, chain, 2) for _ in range(15)]
    texts += [generate_words(rng, 30) + ["la", "la"] * 200 for _ in range(10)] + texts[
        :5
    ] * 4
    rng.shuffle(texts)
    texts = list(map(" ".join, texts))

    weights = list(map(weights_of, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if jaccard_similarity(weights[a], weights[b]) >= 0.8
    ]
    expected = [
        (n, c, n == c) for n, c in enumerate(compute_component_ids(len(texts), edges))
    ]
    classes_df = near_duplicate_classes(
        create_documents(spark, texts).repartition(3), settings
    )
    assert collect_multiset(classes_df.drop("digest")) == collect_multiset(expected)


def test_skewed_bucket_splits_into_small_tiles_and_skips_connected_pairs(spark):
    members_df = spark.range(3_000).select(
        lit(0).alias("bucket"),
        col("id").alias("node"),
        least("id", lit(5)).alias("label"),
    )
    tile_sizes = [
        row["count"]
        for row in deal_into_tiles(members_df, 100)
        .groupBy(*TILE_KEYS)
        .count()
        .collect()
    ]
    assert max(tile_sizes) == 105 and sum(tile_sizes) < 3_200


def test_texts_sharing_only_a_passage_are_not_compared(spark, monkeypatch):
    max_bucket_sizes = []

    def tiling_spy(members_df, block_rows):
        max_bucket_sizes.append(
            max(collect_multiset(members_df.select("bucket")).values())
        )
        return deal_into_tiles(members_df, block_rows)

    monkeypatch.setattr(near_duplicates, "deal_into_tiles", tiling_spy)
    rng = random.Random(3)
    passage = generate_text(rng, 100)
    texts = [
        f"{passage} {generate_text(rng, num_words)}"
        for num_words in [30] * 600 + [5] * 3
    ]
    classes_df = near_duplicate_classes(
        create_documents(spark, texts), MinHashSettings(block_rows=20)
    )
    assert collect_multiset(
        classes_df.filter("NOT kept").select("doc_id")
    ) == collect_multiset([(601,), (602,)])
    assert max(max_bucket_sizes) <= 23


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(2), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (None, "two  WORDS"),
        (5, "two"),
    ]
    rows += [
        (6, long_text),
        (7, long_text + " more"),
        (8, "repeated"),
        (8, "repeated"),
        (8, "another"),
    ]
    docs_df = with_clashing_columns(
        create_documents_with_ids(spark, rows), "digest", "node", "kept", "row", "rows"
    )
    classes_df = near_duplicate_classes(docs_df).select("doc_id", "class_id")
    assert collect_multiset(classes_df) == collect_multiset(
        zip((row[0] for row in rows), [1, 1, 1, 4, 4, 5, 6, 6, 8, 8, 8])
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(
        deduplicated_df.select("doc_id", "text")
    ) == collect_multiset(rows[n] for n in (0, 3, 5, 6, 8, 10))
    assert drop_near_duplicates(create_documents(spark, [])).count() == 0
