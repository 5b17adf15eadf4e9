"""Test licence detection on synthetic documents and against a brute-force passage search."""

import random
from itertools import pairwise

import pytest

from starmart.llm.licence_templates import TEMPLATES, Template
from starmart.llm.licences import scan_licences
from tests.llm.support import (
    index_by_id,
    create_documents,
    generate_text,
    with_clashing_columns,
    create_documents_with_ids,
)
from tests.support import collect_multiset, get_physical_plan

NOTICES = {
    "Released under the MIT License.": "MIT",
    "// Licenced under the APACHE licence,\n// version 2.0": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "See the GNU General Public License (version 2).": "GPL-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "The table was reserved under the name of all MIT staff with a driving license.": None,
}


def test_detects_notices_embedded_in_text(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 300)} {notice} {generate_text(rng, 9)}"
        for notice in NOTICES
    ]
    results = index_by_id(scan_licences(create_documents(spark, texts)))
    assert [results[n].licence for n in range(len(texts))] == list(NOTICES.values())
    assert [tuple(match) for match in results[0].matches] == [
        (301, 304, "MIT", "permissive", 1.0)
    ]


def test_each_template_matches_only_its_own_licence(spark):
    results = index_by_id(
        scan_licences(
            create_documents(spark, [template.text for template in TEMPLATES])
        )
    )
    for doc_id, template in enumerate(TEMPLATES):
        assert [(m.licence, m.dice) for m in results[doc_id].matches] == [
            (template.licence, 1)
        ]


def test_edited_licence_matches_and_most_restrictive_licence_takes_precedence(spark):
    bsd_text = next(
        template.text for template in TEMPLATES if template.licence == "BSD-3-Clause"
    )
    edited_text = "All rights reserved." + bsd_text.replace(
        "the copyright holder", "Made-Up Widgets"
    )
    results = index_by_id(
        scan_licences(
            create_documents(
                spark, [edited_text, edited_text + " Images under CC BY-ND 4.0"]
            )
        )
    )
    assert results[0].licence == "BSD-3-Clause" and 0.9 < results[0].dice < 1
    assert (results[1].licence, len(results[1].matches)) == ("CC-BY-ND-4.0", 3)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_bound_pruning_has_no_false_negatives(spark, threshold):
    rng = random.Random(1)
    template = "a b c d a b e f g h".split()
    template_bigrams = set(pairwise(template))

    def compute_max_dice(words):
        bigrams = list(pairwise(words))
        passages = (bigrams[i:j] for j in range(len(bigrams) + 1) for i in range(j))
        counts = (
            (len(template_bigrams & set(p)), sum(b not in template_bigrams for b in p))
            for p in passages
        )
        return max(
            (
                2 * matched / (len(template_bigrams) + matched + unmatched)
                for matched, unmatched in counts
            ),
            default=0,
        )

    def perturb_template():
        sampled_words = (word for word in template * 2 if rng.random() < 0.8)
        return [
            word if rng.random() < 0.85 else rng.choice("abxyz")
            for word in sampled_words
        ]

    texts = [perturb_template() for _ in range(200)]
    input_df = create_documents(spark, map(" ".join, texts))
    results = index_by_id(
        scan_licences(input_df, [Template("T", "any", " ".join(template))], threshold)
    )
    expected = [
        dice if dice >= threshold else None for dice in map(compute_max_dice, texts)
    ]
    assert [results[n].dice for n in range(len(texts))] == pytest.approx(expected)
    assert None in expected and any(expected)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000 + "under the ISC License " * 500
    rows = [
        (1, None),
        (2, ""),
        (None, "all rights reserved"),
        (3, long_text),
        (4, "?"),
        (4, "?"),
    ]
    input_df = with_clashing_columns(
        create_documents_with_ids(spark, rows), "matches", "licence", "dice"
    )
    assert collect_multiset(
        scan_licences(input_df).select("doc_id", "family")
    ) == collect_multiset(
        [
            (1, None),
            (2, None),
            (None, "proprietary"),
            (3, "permissive"),
            (4, None),
            (4, None),
        ]
    )
    assert scan_licences(create_documents(spark, [])).count() == 0
    assert (
        scan_licences(create_documents(spark, ["any text"]), templates=[])
        .first()
        .matches
        == []
    )


def test_plan_has_no_python_udfs_or_shuffles(spark):
    plan = get_physical_plan(
        scan_licences(spark.range(9).selectExpr("id doc_id", "string(id) text"))
    )
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )
