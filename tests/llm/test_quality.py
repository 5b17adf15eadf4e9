"""Test ordinal regression on a known model, and the classifier on held-out synthetic documents."""

import random

import numpy as np
import pytest

from starmart.llm.ordinal import SparseRows, fit_ordinal
from starmart.llm.quality import fit_quality_model, score_quality, select_by_quality
from tests.llm.support import (
    index_by_id,
    create_documents,
    generate_prose,
    generate_words,
    with_clashing_columns,
    create_documents_with_ids,
)
from tests.support import collect_multiset, create_dataframe

RATING_SCHEMA = "doc_id long, grade double"
TRAIN_SIZE = 450


def generate_graded_text(rng: random.Random, grade: int) -> str:
    """Generate prose that is all caps (grade 1), has a placeholder insult (3) or is clean (5)."""
    text = generate_prose(rng, rng.randint(3, 12))
    return {
        1: text.upper().replace(" ", "!! "),
        3: text.replace(" ", " blork ", 1),
        5: text,
    }[grade]


@pytest.fixture(scope="module")
def grades() -> list[int]:
    return random.Random(0).choices([1, 3, 5], k=600)


@pytest.fixture(scope="module")
def corpus(spark, grades):
    rng = random.Random(1)
    return create_documents(
        spark, [generate_graded_text(rng, grade) for grade in grades]
    )


@pytest.fixture(scope="module")
def model(spark, corpus, grades):
    edge_cases = [(None, 5), (TRAIN_SIZE, None), (0, grades[0]), (10**9, 1)]
    return fit_quality_model(
        corpus,
        create_dataframe(
            spark, [*enumerate(grades[:TRAIN_SIZE]), *edge_cases], RATING_SCHEMA
        ),
    )


def test_fit_ordinal_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2, -1, 0])
    thresholds = np.array([-1, 0.5, 2])
    features = rng.normal(size=(20_000, 3))
    ratings = thresholds.searchsorted(
        features @ weights + rng.logistic(size=len(features))
    )
    rows = SparseRows(
        np.tile(range(3), len(features)), features.ravel(), np.full(len(features), 3)
    )
    fitted = fit_ordinal(rows, ratings, np.ones(3, bool), penalty=0.01)
    assert fitted.weights == pytest.approx(weights, abs=0.06)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.06)
    mean_grade = fitted.expected_grade(rows.times(fitted.weights)).mean()
    assert mean_grade == pytest.approx(ratings.mean(), abs=0.01)


def test_predicts_grades_of_held_out_documents(corpus, model, grades):
    scores = index_by_id(score_quality(corpus, model, min_grade=5))
    held_out_ids = range(TRAIN_SIZE, len(grades))
    assert (
        np.mean([round(scores[n].expected_grade) == grades[n] for n in held_out_ids])
        > 0.95
    )
    assert np.mean([scores[n].kept == (grades[n] == 5) for n in held_out_ids]) > 0.97
    selected_ids = {
        row.doc_id for row in select_by_quality(corpus, model, min_grade=2).collect()
    }
    assert selected_ids == {n for n, grade in enumerate(grades) if grade > 1}


def test_rejects_unseen_forms_of_toxic_stem_but_tolerates_one_in_long_text(spark):
    rng = random.Random(3)

    def generate_document(num_sentences: int, num_insults: int) -> str:
        # Use a placeholder stem for the insult, with random suffixes that rarely repeat.
        words = generate_prose(rng, num_sentences).split()
        for suffix in generate_words(rng, num_insults):
            words.insert(rng.randrange(len(words)), f"blork{suffix}")
        return " ".join(words)

    insult_counts = rng.choices([0, 0, 3], k=400)
    train_df = create_documents(
        spark, [generate_document(rng.randint(3, 12), count) for count in insult_counts]
    )
    model = fit_quality_model(
        train_df,
        create_dataframe(spark, enumerate(5 - n for n in insult_counts), RATING_SCHEMA),
    )
    test_df = create_documents(
        spark,
        [
            *(generate_document(8, 3 * (n % 2)) for n in range(100)),
            generate_document(500, 1),
        ],
    )
    scores = index_by_id(score_quality(test_df, model, min_grade=5))
    assert [scores[n].kept for n in range(101)] == [n % 2 == 0 for n in range(101)]


def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, corpus, grades
):
    ratings_df = create_dataframe(spark, enumerate(grades), RATING_SCHEMA)
    first, second = (
        fit_quality_model(corpus.repartition(n), ratings_df, 90) for n in (1, 5)
    )
    assert np.array_equal(first.weights, second.weights) and first.weights.any()
    assert len(fit_quality_model(corpus, ratings_df, max_examples=1).grades) == 1
    assert len(fit_quality_model(corpus, ratings_df, max_cells=1).grades) == 0


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    clean_text = generate_prose(rng, 8)
    long_text = generate_prose(rng, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, clean_text),
        (4, long_text),
        (5, clean_text),
        (5, clean_text),
    ]
    docs_df = with_clashing_columns(
        create_documents_with_ids(spark, rows), "kept", "assessment", "tail_probability"
    )
    scored_df = score_quality(docs_df, model, min_grade=3)
    assert collect_multiset(scored_df.select("doc_id", "kept")) == collect_multiset(
        [(n, n not in (1, 2, 3)) for n, _ in rows]
    )
    assert tuple(scored_df.filter("doc_id = 1").first()) == (1, 1.0, 0.0, False)
    selected_df = select_by_quality(docs_df, model, min_grade=3)
    assert (selected_df.columns, selected_df.count()) == (docs_df.columns, 4)
    assert score_quality(create_documents(spark, []), model, min_grade=3).count() == 0


def test_model_without_ratings_keeps_all_documents(spark, corpus):
    model = fit_quality_model(
        with_clashing_columns(corpus, "grade"),
        create_dataframe(spark, [], RATING_SCHEMA),
    )
    assert set(collect_multiset(score_quality(corpus, model, 5).drop("doc_id"))) == {
        (None, 1.0, True)
    }
