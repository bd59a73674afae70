"""Tests for PII detection and redaction. All names, numbers, addresses and credentials are fake."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from salescurve.llm import queries
from salescurve.llm.pii import (
    find_personal_data,
    fit_span_classifier,
    redact_personal_data,
)
from salescurve.llm.weak_supervision import fit_label_model
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text

CARD = "4111 1111 1111 1111"

REDACTIONS = {
    "🙂 write to ana.b@mail.example.com, now": "🙂 write to <EMAIL>, now",
    "from 192.0.2.17 or 192.0.2.256": "from <IP> or 192.0.2.256",
    f"{CARD} not 4111 1111 1111 1112": "<CARD> not 4111 1111 1111 1112",
    "ring +1 (202) 555-0147": "ring <PHONE>",
    "both +1 192.168.100.200 kinds": "both <PHONE> kinds",
    "+1 (202) 555-0147 4111111111111111 192.0.2.17": "<PHONE_NUMBER> <CARD_NUMBER> <IP>",
    "please call (202) 555-0199 today": "please call <LOCAL_PHONE> today",
    "reach bob [at] example [dot] org": "reach <SPELLED_EMAIL>",
    "her ssn is 219-09-9999.": "her ssn is <SSN>.",
    "pay to DE89 3704 0044 0532 0130 00 soon": "pay to <IBAN> soon",
    "with password=0f1e2d3c4b5a697887 set": "with password=<CREDENTIAL> set",
    "she lives at 12 Invented Street now": "she lives at <ADDRESS> now",
    "ask Dr. Maria Inventada about it": "ask Dr. <NAME> about it",
}

NON_PII_TEXTS = [
    "it began on 2021-03-04 in New York and cost 1 200 300",
    "see commit 9fceb02d0ae598e95dc970b74767f19372d61af8 of version 3.2",
    "Buy Buy Buy Buy now",
    "a mail@ sign and + 12 apples",
]


def is_luhn_valid(digits: str) -> bool:
    digit_sums = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(digits[::-1])
    )
    return sum(digit_sums) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(span: str) -> str:
        return re.sub("[^0-9]", "", span)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 12 <= len(extract_digits(s)) <= 19
            and is_luhn_valid(extract_digits(s)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 9 <= len(extract_digits(s)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, [*enumerate([*REDACTIONS, *NON_PII_TEXTS]), *EDGE_CASE_ROWS]
    )


@pytest.fixture(scope="module")
def classifier(docs):
    return fit_span_classifier(docs)


def test_base_spans_match_regex_reference(spark, tmp_path):
    fragments = [
        *"0159..-- @+(a_é🙂\n",
        "255",
        "256",
        "0007",
        "1.2.",
        "b.c",
        "a@b.c",
        "+49 30",
        CARD,
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=60)) for seed in range(400)
    ]
    texts.append(
        " 🙂 ".join(f"u{number}@example.org 10.0.0.{number}" for number in range(700))
    )
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    total_counts = Counter()
    for row in queries.personal_data(spark, str(tmp_path)).collect():
        expected = base_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected]
        kind_counts = Counter(kind for kind, _, _ in expected)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert row[1:5] == (
            kind_counts["email"],
            kind_counts["ip"],
            kind_counts["card"],
            kind_counts["phone"],
        )
        total_counts += kind_counts
    assert min(total_counts.values()) > 20 and len(total_counts) == 4


def test_redacts_pii_and_preserves_other_text(docs, classifier):
    redacted = redact_personal_data(docs, classifier)
    expected = [*enumerate([*REDACTIONS.values(), *NON_PII_TEXTS]), *EDGE_CASE_ROWS]
    assert Counter((row.doc_id, row.text) for row in redacted.collect()) == Counter(
        expected
    )
    assert redacted.columns == docs.columns
    plan = redacted._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|EvalPython|MapInArrow|Pandas", plan)


def test_pathological_inputs_do_not_hang_or_overflow(spark, classifier):
    repetitive_texts = [
        "7" * 300_000,
        "1-" * 100_000,
        "a" * 300_000 + "@",
        "+1" + " " * 100_000,
        "Aa " * 3000,
    ]
    filler = random_text(1, 30)
    texts = [
        *repetitive_texts,
        "x@a" + ".b" * 100_000,
        f"{filler} é a@example.org " * 3000,
    ]
    redacted = redact_personal_data(documents(spark, enumerate(texts)), classifier)
    actual = [
        row.text for row in sorted(redacted.collect(), key=lambda row: row.doc_id)
    ]
    assert actual == [*repetitive_texts, "<EMAIL>", f"{filler} é <EMAIL> " * 3000]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    y_true = rng.choice([-1, 1], 20_000, p=[0.6, 0.4])
    accuracies = np.array([0.95, 0.8, 0.7, 0.6])
    votes = y_true[:, None] * np.where(rng.random((20_000, 4)) < accuracies, 1, -1)
    votes, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    model = fit_label_model(np.zeros(len(votes), int), votes, counts, 1)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.shares == pytest.approx([0.4], abs=0.02)
