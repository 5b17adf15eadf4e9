"""Train a quality classifier on graded ratings and use it to score and filter documents.

Each text is hashed into a feature vector of *term* (word or stem) frequencies and word shape
frequencies (case, length, trailing punctuation, and whether the word repeats the previous one).
Shapes separate prose from junk in any language. Terms capture the topic, and stems generalize to
inflected forms not seen in training. An ordinal regression predicts the expected grade and the
probability of reaching a given grade. It is fitted on the shapes first, then refitted with the
terms that explain the residuals of the shape-only model.
"""

from itertools import pairwise
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log,
    size,
    xxhash64,
)

from starmart.llm.arrays import (
    list_array,
    list_values,
    counts_to_row_indices,
    run_length_encode,
    mix64,
)
from starmart.llm.frames import (
    select_id_and_text,
    id_column,
    split_batches,
    map_text_batches,
    text_column,
)
from starmart.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from starmart.llm.words import Words, split_at_punctuation, split_at_spaces
from starmart.sources.scratch import materialize_with_metric, scratch_scope

DIMENSIONS = 2**20
SHAPE_DIMENSIONS = 2**14

STEM_BYTES = (4, 5, 6, 7)
# Term features saturate at this relative frequency, so one occurrence in a long text counts little.
TERM_SATURATION_FREQUENCY = 0.02

# Added to the word count to smooth that frequency, which is unreliable for short texts.
_SMOOTHING_WORDS = 100
_LONG_WORD_BYTES = 12


@scratch_scope()
def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    max_cells: int = 10_000_000,
    penalty: float = 0.003,
) -> OrdinalModel:
    """Train on the documents labelled in ``ratings`` (``doc_id``, numeric ``grade``).

    Training uses a uniform, reproducible sample of at most ``max_examples`` whole documents, with
    at most ``max_cells`` non-zero feature values (8 bytes each) in total. Ratings with a null id or
    grade are dropped, identical ratings are deduplicated, and conflicting ratings of a document are
    all kept. With no ratings, the model accepts every text.
    """
    examples, n_cells = materialize_with_metric(
        _sample_training_examples(documents, ratings, max_examples),
        "examples",
        F.sum(size("columns")),
    )
    feature_mask = np.arange(DIMENSIONS) < SHAPE_DIMENSIONS
    labels, features = _fetch(examples, [], max_cells)
    shape_model = fit_ordinal(
        features, labels["grade"].to_numpy(), feature_mask, penalty
    )

    terms = _select_significant_terms(
        examples,
        n_cells,
        _predict_grade_probabilities(labels, features, shape_model),
        shape_model.grades,
    )
    feature_mask[terms] = True
    labels, features = _fetch(examples, terms, max_cells)
    return fit_ordinal(features, labels["grade"].to_numpy(), feature_mask, penalty)


def score_quality(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and a ``kept`` flag for each row.

    The tail probability is P(grade >= ``min_grade``), and a document is kept if it is at least
    ``min_probability``. Null or blank text gets the lowest grade with probability 1. Each row is
    scored independently on its full text, regardless of its id, and no shuffle is needed.
    """
    scored = documents.select(
        id_column("doc_id"), _predict_quality(model, min_grade).alias("assessment")
    )
    return scored.select("doc_id", "assessment.*").withColumn(
        "kept", col("tail_probability") >= min_probability
    )


def select_by_quality(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that ``score_quality`` flags as kept, preserving all columns."""
    return documents.where(
        _predict_quality(model, min_grade).tail_probability >= min_probability
    )


def text_features(texts: pa.Array) -> SparseRows:
    """Compute scaled term frequencies, capped at 1, and square roots of word shape frequencies."""
    (term_rows, terms), tokens = _hash_terms(
        split_at_punctuation(texts)
    ), split_at_spaces(texts)
    term_columns = SHAPE_DIMENSIONS + terms % (DIMENSIONS - SHAPE_DIMENSIONS)
    shape_columns = mix64(_shapes(tokens)) % SHAPE_DIMENSIONS
    columns = np.concatenate([term_columns, shape_columns]).view(np.int64)
    rows = np.concatenate([term_rows, counts_to_row_indices(tokens.counts)])

    flat_indices, counts = run_length_encode(np.sort(rows * DIMENSIONS + columns))
    rows = flat_indices // DIMENSIONS
    columns = (flat_indices & (DIMENSIONS - 1)).astype(np.int32)
    lengths = tokens.counts[rows]
    term_values = np.minimum(
        counts / (lengths + _SMOOTHING_WORDS) / TERM_SATURATION_FREQUENCY, 1
    )
    values = np.where(
        columns < SHAPE_DIMENSIONS, np.sqrt(counts / lengths), term_values
    )
    return SparseRows(
        columns, values.astype(np.float32), np.bincount(rows, minlength=len(texts))
    )


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem."""
    rows = counts_to_row_indices(words.counts)
    stems = ((rows[stemmed], hashes) for stemmed, hashes in words.stems(STEM_BYTES))
    return tuple(map(np.concatenate, zip((rows, words.hashes()), *stems)))


def _shapes(tokens: Words) -> np.ndarray:
    """Encode each word's first and last byte class, length bucket and repeat flag as an integer."""
    byte_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("09", "AZ", "az"):
        byte_classes[ord(first) : ord(last) + 1] = ord(first)
    byte_classes[0x80:] = ord("a")

    hashes = tokens.hashes() + counts_to_row_indices(tokens.counts).astype(np.uint64)
    is_repeat = np.zeros(len(hashes), np.uint64)
    is_repeat[1:] = hashes[1:] == hashes[:-1]
    first_class = byte_classes[tokens.data[tokens.starts]]
    last_class = byte_classes[tokens.data[tokens.starts + tokens.lengths - 1]]
    length_bucket = np.minimum(tokens.lengths, _LONG_WORD_BYTES).astype(np.uint64) // 3
    return first_class << 24 | last_class << 16 | length_bucket << 8 | is_repeat


def _predict_quality(model: OrdinalModel, min_grade: float) -> Column:
    nonzero_indices = np.flatnonzero(model.weights)
    coefs = model.weights[nonzero_indices]
    grades = model.grades
    thresholds = model.thresholds

    @arrow_udf("expected_grade double, tail_probability double")
    def predict(texts: pa.Array) -> pa.Array:
        model = OrdinalModel(
            np.bincount(nonzero_indices, coefs, DIMENSIONS), grades, thresholds
        )
        scores = [np.zeros(0)]
        for batch in split_batches([pa.record_batch({"text": texts})]):
            features = text_features(batch["text"])
            scores.append(
                np.where(
                    features.counts, features.times(model.weights), np.finfo("f4").min
                )
            )
        scores = np.concatenate(scores)
        expected = pa.array(model.expected_grade(scores), from_pandas=True)
        tail = pa.array(model.tail_probability(scores, min_grade))
        return pa.StructArray.from_arrays(
            [expected, tail], ["expected_grade", "tail_probability"]
        )

    return predict(text_column("text"))


def _sample_training_examples(
    documents: DataFrame, ratings: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ratings and return their sampling hash (``draw``), ``grade`` and document features."""
    texts = select_id_and_text(documents)
    sampled = (
        ratings.select(id_column("doc_id"), col("grade").cast("double"))
        .dropna()
        .distinct()
        .join(texts, "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id", "grade"))
        .orderBy("draw")
        .limit(max_examples)
    )

    def featurize(batch: pa.RecordBatch) -> dict:
        features = text_features(batch["text"])
        return {
            "draw": batch["draw"],
            "grade": batch["grade"],
            "columns": list_array(features.columns, features.counts),
            "values": list_array(features.values, features.counts),
        }

    schema = "draw long, grade double, columns array<int>, values array<float>"
    examples = map_text_batches(
        texts.join(broadcast(sampled), "doc_id"), featurize, schema
    )
    return examples.dropDuplicates(["draw"])


def _fetch(
    examples: DataFrame, terms: list[int], max_cells: int
) -> tuple[pa.Table, SparseRows]:
    """Collect labels and features (shapes and ``terms``) in ``draw`` order, up to ``max_cells``."""
    predicate = f"cell.columns < {SHAPE_DIMENSIONS}"
    if terms:
        predicate += f" OR cell.columns IN ({', '.join(map(str, terms))})"
    cells = expr(f"filter(arrays_zip(columns, `values`), cell -> {predicate})")
    selected = examples.withColumn("cells", cells).select(
        "draw", "grade", "cells.columns", "cells.values"
    )
    sizes = (
        selected.select("draw", size("columns").alias("cells"))
        .toArrow()
        .sort_by("draw")
    )
    cutoff = np.cumsum(sizes["cells"].to_numpy()).searchsorted(max_cells, side="right")
    if cutoff < len(sizes):
        selected = selected.where(col("draw") < sizes["draw"][cutoff].as_py())
    collected = selected.toArrow().sort_by("draw")
    features = SparseRows(
        list_values(collected["columns"])[0], *list_values(collected["values"])
    )
    return collected.select(["draw", "grade"]), features


def _predict_grade_probabilities(
    labels: pa.Table, features: SparseRows, model: OrdinalModel
) -> pa.Table:
    """Return each example's ``draw`` followed by one predicted probability column per grade."""
    scores = features.times(model.weights)
    tails = [*(model.tail_probability(scores, grade) for grade in model.grades), 0]
    probs = {
        f"chance_{n}": tail - next_tail
        for n, (tail, next_tail) in enumerate(pairwise(tails))
    }
    return pa.table({"draw": labels["draw"], **probs})


def _select_significant_terms(
    examples: DataFrame, n_cells: int, probs: pa.Table, grades: np.ndarray
) -> list[int]:
    """Select terms whose observed grades differ significantly from the predicted ``probs``.

    Weights on other terms would only overfit the examples and accumulate as noise in long texts.
    """
    log_likelihood_ratio = F.sum(lit(0.0))
    for grade, prob_col in zip(grades.tolist(), probs.column_names[1:]):
        observed = count_if(col("grade") == grade)
        expected = greatest(F.sum(prob_col), lit(0.1))
        log_likelihood_ratio += observed * log(greatest(observed, lit(1)) / expected)
    # Approximately the largest ratio expected by chance when testing this many terms.
    threshold = log1p(min(n_cells, DIMENSIONS)) + max(len(grades) - 3, 0)
    significant_terms = (
        examples.join(broadcast(examples.sparkSession.createDataFrame(probs)), "draw")
        .withColumn("term", explode("columns"))
        .where(col("term") >= SHAPE_DIMENSIONS)
        .groupBy("term")
        .agg(log_likelihood_ratio.alias("ratio"))
        .where(col("ratio") > threshold)
    )
    return sorted(significant_terms.toArrow()["term"].to_pylist())
