"""Test spherical cap filters and embedding connected components against brute-force references."""

from itertools import product

import numpy as np

from starmart.llm.cap_filters import SphericalCapFilters, Decoder, list_decode
from starmart.llm.embedding_duplicates import embedding_components
from tests.llm.support import compute_component_ids, with_clashing_columns
from tests.support import collect_multiset, create_dataframe

SCHEMA = "vec_id long, embedding array<float>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_finds_every_direction_over_the_threshold():
    dot_products = np.random.default_rng(0).normal(size=(3, 40, 6))
    codewords = product(range(6), repeat=3)
    scores = np.array(
        [
            sum(dot_products[b, :, c] for b, c in enumerate(codeword))
            for codeword in codewords
        ]
    )
    expected = np.argwhere((scores >= np.minimum(3, scores.max(axis=0))).T)
    assert sorted(zip(*list_decode(dot_products, 3))) == list(map(tuple, expected))


def test_filters_have_high_recall_at_threshold_and_few_false_positives():
    rng = np.random.default_rng(1)
    for dimension in (3, 64, 384):
        vectors = normalize_vectors(rng.normal(size=(800, dimension)))
        decoder = Decoder(SphericalCapFilters(), dimension)
        assignments = set(zip(*decoder.filters_of(vectors)))
        neighbour_assignments = set(
            zip(*decoder.filters_of(generate_vectors_at_cosine(vectors, 0.95, rng)))
        )
        assert len(
            {row for row, _ in assignments & neighbour_assignments}
        ) > 0.99 * len(vectors)
    assert len({filter_id for _, filter_id in assignments}) > 0.99 * len(assignments)


def test_degrees_and_components_match_all_pairs_comparison(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.normal(size=(120, 32)))
    chain = [base_vectors[:1]]
    for _ in range(8):
        chain.append(generate_vectors_at_cosine(chain[-1], 0.965, rng))
    clusters = [
        generate_vectors_at_cosine(np.repeat(base_vectors[1:2], 40, axis=0), c, rng)
        for c in (0.999, 0.985)
    ]
    above_threshold = generate_vectors_at_cosine(base_vectors[2:30], 0.97, rng)
    below_threshold = generate_vectors_at_cosine(base_vectors[30:60], 0.949, rng)
    duplicates = np.repeat(base_vectors[2:4], 5, axis=0)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                *chain,
                *clusters,
                7 * above_threshold,
                below_threshold,
                duplicates,
            ]
        )
    )
    vectors = vectors.astype(np.float32).astype(np.float64)

    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    component_ids = compute_component_ids(len(vectors), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum(), component_id, n == component_id)
        for n, component_id in enumerate(component_ids)
    ]
    input_df = create_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    assert collect_multiset(embedding_components(input_df)) == collect_multiset(
        expected
    )
    assert collect_multiset(
        embedding_components(input_df.repartition(5), block_rows=25)
    ) == collect_multiset(expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e37, 2e37]),
        (21, [1.0, 2.0, 0.0]),
    ]
    input_df = create_dataframe(
        spark, [*enumerate(invalid_vectors), *valid_rows], SCHEMA
    )
    result_df = embedding_components(
        with_clashing_columns(input_df, "node", "vector", "kept", "label")
    )
    expected_valid = [
        (20, 2, 20, True),
        (20, 2, 20, True),
        (None, 2, 20, False),
        (21, 0, 21, True),
    ]
    assert collect_multiset(result_df) == collect_multiset(
        [*((n, 0, n, True) for n in range(len(invalid_vectors))), *expected_valid]
    )
    assert embedding_components(create_dataframe(spark, [], SCHEMA)).count() == 0
