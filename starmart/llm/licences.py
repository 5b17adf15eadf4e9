"""Detect licence texts and notices anywhere in a document, using only built-in Spark functions.

Texts are normalised to lower-case words. A passage is then compared with a template by the Dice
coefficient of their word bigrams, ``2 * shared / (template + passage)``. Template bigrams are
deduplicated on both sides; every other bigram in the passage lowers the score.

At a threshold t, a passage must contain at least ``t / (2 - t)`` of a template's bigrams, and its
non-template bigrams cannot exceed ``2 * (1 - t) / t`` times the template size. The first bound
prunes nearly all templates for nearly all documents, and the second prunes passages that are too
long. Neither introduces false negatives.

The scan is a single per-row expression with no shuffle, so it is unaffected by key or source skew.
"""

from collections.abc import Callable, Sequence
from math import ceil, floor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    col,
    exists,
    explode,
    get,
    lit,
    lower,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm.frames import select_id_and_text
from starmart.llm.licence_templates import FAMILIES, PROPRIETARY, TEMPLATES, Template
from starmart.operators.frames import literal

# The templates are embedded in the query plan, which is sent to every task.
MAX_TEMPLATE_CHARACTERS = 2_000_000

# Maps spelling variants to their canonical form.
EQUIVALENT_SPELLINGS = {"licenc": "licens", "&": " and "}

_TEMPLATES_TYPE = (
    "array<struct<licence string, family string, bigrams array<long>, min_shared int,"
    " max_foreign int>>"
)
_EPSILON = 1e-9


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.85,
) -> DataFrame:
    """Return one row per row of ``documents``, with the licences detected in its full ``text``.

    ``matches`` lists, in text order, each template's best passage that meets the threshold: its
    ``first_word`` and ``last_word`` (zero-based), ``licence``, ``family`` and ``dice``. Overlaps
    are resolved in favour of the passage that matches more of the text, then the higher ``dice``.

    The top-level ``licence``, ``family`` and ``dice`` come from the governing match: the strictest
    licence granted, falling back to the "all rights reserved" notice common in copyright lines.
    Ties go to the earlier passage. All three are null when nothing matches, as for a null or empty
    text. Ids are passed through unchanged, including nulls and duplicates.

    Raises:
        ValueError: The threshold is out of range, or the templates are too long.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    prepared = _prepare_templates(documents.sparkSession, templates, threshold)
    template_bigrams = sorted(
        {bigram for template in prepared for bigram in template["bigrams"]}
    )

    hits = _let_bind(
        _bigram_hashes(col("text")),
        lambda bigrams: _find_bigram_hits(bigrams, template_bigrams),
    )
    passages = _let_bind(
        hits,
        lambda hits: _match_templates(
            hits, literal(prepared, _TEMPLATES_TYPE), threshold
        ),
    )
    # The explode ensures the matches are evaluated once, however often later steps reference them.
    matches_df = select_id_and_text(documents).select(
        "doc_id",
        explode(array(_let_bind(passages, _drop_overlapping_passages))).alias(
            "matches"
        ),
    )
    return matches_df.withColumn("governing", _governing_match(col("matches"))).select(
        "doc_id", "governing.licence", "governing.family", "governing.dice", "matches"
    )


def _let_bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it in a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def _bigram_hashes(text: Column) -> Column:
    """Normalise the text and return the hashes of its word bigrams, in order."""
    text = lower(text)
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))

    def hash_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return transform(next_words, lambda word, index: xxhash64(words[index], word))

    return _let_bind(array_remove(split(text, r"[^\p{L}\p{N}]+"), ""), hash_bigrams)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[Template], threshold: float
) -> list[dict]:
    """Compute each template's bigrams and passage size bounds, skipping those without bigrams."""
    texts = [template.text for template in templates]
    if sum(map(len, texts)) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates may have {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    bigrams_col = transform(
        literal(texts, "array<string>"), lambda t: array_distinct(_bigram_hashes(t))
    )
    (bigram_lists,) = spark.range(1, numPartitions=1).select(bigrams_col).first()
    return [
        {
            "licence": template.licence,
            "family": template.family,
            "bigrams": bigrams,
            "min_shared": ceil(len(bigrams) * threshold / (2 - threshold) - _EPSILON),
            "max_foreign": floor(
                len(bigrams) * 2 * (1 - threshold) / threshold + _EPSILON
            ),
        }
        for template, bigrams in zip(templates, bigram_lists)
        if bigrams
    ]


def _find_bigram_hits(bigrams: Column, template_bigrams: list[int]) -> Column:
    """Return each ``bigram`` that occurs in any template, with its text position (``place``)."""

    def to_hit(bigram: Column, position: Column) -> Column:
        return when(
            bigram.isin(template_bigrams),
            struct(position.alias("place"), bigram.alias("bigram")),
        )

    return array_compact(transform(bigrams, to_hit))


def _match_templates(hits: Column, templates: Column, threshold: float) -> Column:
    """Return the best passage for each template, keeping only those that meet the threshold."""

    def filter_candidates(doc_bigrams: Column) -> Column:
        return F.filter(
            templates,
            lambda template: (size(doc_bigrams) >= template.min_shared)
            & (
                size(array_intersect(template.bigrams, doc_bigrams))
                >= template.min_shared
            ),
        )

    def match_template(template: Column) -> Column:
        template_hits = F.filter(
            hits, lambda hit: array_contains(template.bigrams, hit.bigram)
        )
        return _let_bind(
            template_hits,
            lambda template_hits: _find_best_passage(template_hits, template),
        )

    best_passages = transform(
        _let_bind(array_distinct(hits.bigram), filter_candidates), match_template
    )
    return F.filter(best_passages, lambda passage: passage.dice >= threshold - _EPSILON)


def _find_best_passage(hits: Column, template: Column) -> Column:
    """Return the passage most similar to a template, given the ``hits`` for its bigrams.

    An optimal passage never starts or ends inside a run of consecutive hits, so only run boundaries
    are considered. Each start is paired only with the few run ends within the size bound.
    """

    def find_run_boundaries(direction: int) -> Column:
        return F.filter(
            sequence(lit(0), size(hits) - 1),
            lambda i: ~get(hits, i + direction).place.eqNullSafe(
                hits[i].place + direction
            ),
        )

    def score_passage(first: Column, last: Column) -> Column:
        num_unmatched = hits[last].place - hits[first].place - (last - first)
        num_shared = size(
            array_distinct(F.slice(hits, first + 1, last - first + 1).bigram)
        )
        dice = _let_bind(
            num_shared, lambda n: 2 * n / (size(template.bigrams) + n + num_unmatched)
        )
        scored_passage = struct(
            dice.alias("dice"),
            (-first).alias("earliness"),
            num_shared.alias("shared"),
            hits[first].place.alias("first_word"),
            (hits[last].place + 1).alias("last_word"),
            template.licence.alias("licence"),
            template.family.alias("family"),
        )
        within_bounds = (num_unmatched <= template.max_foreign) & (
            last - first + 1 >= template.min_shared
        )
        return when(within_bounds, scored_passage)

    def select_best(run_ends: Column) -> Column:
        def select_best_for_start(first: Column, run_index: Column) -> Column:
            candidate_ends = F.slice(run_ends, run_index + 1, template.max_foreign + 1)
            return array_max(
                transform(candidate_ends, lambda last: score_passage(first, last))
            )

        return array_max(transform(find_run_boundaries(-1), select_best_for_start))

    return _let_bind(find_run_boundaries(1), select_best)


def _drop_overlapping_passages(passages: Column) -> Column:
    """Drop passages that overlap a higher-ranked one and return the rest in text order."""

    def ranking_key(passage: Column) -> Column:
        coverage = (passage.shared * passage.dice).alias("explained")
        return struct(
            coverage, passage.dice.alias("dice"), passage.licence.alias("licence")
        )

    def overlaps_better_passage(passage: Column) -> Column:
        return exists(
            passages,
            lambda other: (other.first_word <= passage.last_word)
            & (passage.first_word <= other.last_word)
            & (ranking_key(other) > ranking_key(passage)),
        )

    fields = ("first_word", "last_word", "licence", "family", "dice")
    retained_passages = F.filter(
        passages, lambda passage: ~overlaps_better_passage(passage)
    )
    return sort_array(
        transform(retained_passages, lambda p: struct(*(p[f].alias(f) for f in fields)))
    )


def _governing_match(matches: Column) -> Column:
    precedence = [
        PROPRIETARY,
        *(family for family in FAMILIES if family != PROPRIETARY),
    ]

    def rank_match(match: Column, index: Column) -> Column:
        rank = array_position(lit(precedence), match.family)
        return struct(
            rank.alias("rank"), (-index).alias("earliness"), match.alias("match")
        )

    return array_max(transform(matches, rank_match))["match"]
