"""Tests for license detection against brute-force template containment over sliding windows."""

import random
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest

from salescurve.llm import queries
from salescurve.llm.license_templates import standard_templates
from salescurve.llm.licenses import ContainmentConfig, TemplateIndex, scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, replace_words
from tests.support import to_sorted_tuples

NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def best_containment(text: str, template: str) -> float:
    text_trigrams, template_trigrams = (
        [*zip(w, w[1:], w[2:])] for w in (text.split(), template.split())
    )
    windows = (
        set(text_trigrams[i : i + len(template_trigrams)])
        for i in range(len(text_trigrams))
    )
    return max(len(window & set(template_trigrams)) for window in windows) / len(
        set(template_trigrams)
    )


def test_edited_templates_match_when_containment_meets_threshold():
    rng = random.Random(1)
    templates = [
        (f"L{size}", random_text(size, size))
        for size in (3, 7, 18, 19, 34, 35, 70, 300)
    ]
    texts, expected = [], []
    for seed in range(1000, 1400):
        license_id, template = rng.choice(templates)
        edit_positions = [pos for pos in range(300) if rng.random() < 0.06]
        texts.append(
            f"{random_text(seed, seed % 150)} {replace_words(template, edit_positions)} {random_text(-seed, 9)}"
        )
        containment = best_containment(texts[-1], template)
        expected.append([(license_id, containment)] if containment >= 0.8 else [])
    results = TemplateIndex(templates, ContainmentConfig()).scan(pa.array(texts))
    assert [[match[:2] for match in matches] for matches in results] == expected
    assert 100 < expected.count([]) < 300


def test_standard_templates_match_only_their_own_license():
    templates = standard_templates()
    texts = [
        f"{random_text(i, i % 23)}\n{text}\nThe end"
        for i, (_, text) in enumerate(templates)
    ]
    results = TemplateIndex(templates, ContainmentConfig()).scan(pa.array(texts))
    assert [[match.license for match in matches] for matches in results] == [
        [license_id] for license_id, _ in templates
    ]


def test_detects_both_adjacent_notices():
    pairs = list(permutations(NOTICES, 2)) * 8
    texts = [" ".join([random_text(i, i // 20), *pair]) for i, pair in enumerate(pairs)]
    index = TemplateIndex(standard_templates(), ContainmentConfig())
    for pair, matches in zip(pairs, index.scan(pa.array(texts))):
        assert [match.license for match in matches] == [
            NOTICES[notice] for notice in pair
        ]


def test_detects_licenses_in_generated_documents(spark, sample_dir):
    expected = [
        (
            doc_id,
            ",".join(
                sorted(
                    license_id
                    for notice, license_id in NOTICES.items()
                    if notice in text
                )
            ),
        )
        for doc_id, text in to_sorted_tuples(
            queries.table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    ]
    assert (
        to_sorted_tuples(
            queries.document_licenses(spark, sample_dir), "doc_id", "licenses"
        )
        == expected
    )
    assert any(license_ids for _, license_ids in expected)


def test_handles_edge_case_rows_and_tied_templates(spark):
    templates = [("B", "free for all to use"), ("A", "Free, for all to use!")]
    docs = documents(
        spark, [(1, f"{random_text(1, 130_000)} FREE for all\nto use"), *EDGE_CASE_ROWS]
    )
    results = scan_licenses(docs, templates).collect()
    assert [match for row in results for match in row.matches] == [
        ("A", 1, 3, 130_000, 130_004)
    ]
    assert Counter(row.doc_id for row in results) == Counter(
        [1, *(doc_id for doc_id, _ in EDGE_CASE_ROWS)]
    )
    assert scan_licenses(docs.limit(0)).collect() == []


@pytest.mark.parametrize("templates", [[], [("A", "too short")]])
def test_rejects_invalid_templates(templates):
    with pytest.raises(ValueError):
        TemplateIndex(templates, ContainmentConfig())
