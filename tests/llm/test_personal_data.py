"""Tests for PII detection and redaction. All names, addresses, numbers and keys in this file are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, size

from shelfwright.llm.personal_data import (
    find_personal_data,
    fit_span_classifier,
    redact_spans,
)
from shelfwright.llm.weak_supervision import estimate_reliabilities, fit_logistic
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.plans import get_query_plan


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

REDACTIONS = {
    "Dear John Smith, write to j.s@example.com today": "Dear [NAME], write to [EMAIL] today",
    "ask Dr. Zora Quill or Maria Vogel": "ask Dr. [NAME] or [NAME]",
    "call 555 0100 or (212) 555-0101 or +1 (212) 555-0102.": "call [TELEPHONE] or [TELEPHONE] or [PHONE].",
    "ssn: 078-05-1120, living at 12 Elm Street": "ssn: [IDENTITY], living at [ADDRESS]",
    'token = "00ff00ff00ff00ff00ff00ff" 😀 jo [at] example [dot] org': 'token = "[SECRET]" 😀 [MAILBOX]',
    "iban DE00 1234 5678 1234 5678 90 and 4111111111111111@example.com": "iban [ACCOUNT] and [EMAIL]",
}
NON_PII_TEXTS = [
    "commit 00ff00ff00ff00ff00ff00ff of 2024-01-02, order 212-555-0101",
    "the General Public License and John Doe University",
    "Anna Anna Anna counted 1234567812345678 and 300.1.1.1",
    generate_text(0, 100).title(),
]


def test_em_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.8, 0.62])
    y_true = np.where(rng.random(40_000) < 0.3, 1, -1)[:, None]
    votes = np.where(rng.random((40_000, 3)) < true_reliabilities, y_true, -y_true) * (
        rng.random((40_000, 3)) < 0.8
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    group_ids = np.zeros(len(counts), int)
    unknown_labels = np.full(len(counts), np.nan)
    reliabilities, posteriors = estimate_reliabilities(
        patterns, group_ids, unknown_labels, counts, np.full(3, 0.7)
    )
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02)
    bias, *weights = fit_logistic(
        np.column_stack([np.ones(len(counts)), patterns]), posteriors, counts
    )
    accuracy, majority_vote_accuracy = (
        np.mean((score > 0) == (y_true[:, 0] > 0))
        for score in (bias + votes @ weights, votes.sum(axis=1))
    )
    assert accuracy > majority_vote_accuracy + 0.02


def test_base_spans_match_reference_rules(spark):
    rng = random.Random(0)
    fragments = [
        *"@@..+- (é😀a0",
        "b.c",
        "255",
        "256",
        "007",
        "1.2",
        "4111 1111 1111 1111",
        "4222222222222",
        "+49 30",
        "12345",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(600)] + [
        text for text in EDGE_CASE_TEXTS if len(text or "") < 99
    ]
    docs = documents(
        spark,
        [*enumerate(texts), (None, "a@b.c_d@e.f"), (0, texts[0])],
        "spans",
        "candidates",
        "kind",
    )
    result = find_personal_data(docs, fit_span_classifier(docs))
    assert not re.search("Python|Arrow|Exchange", get_query_plan(result))
    rows = result.collect()
    assert len(rows) == len(texts) + 2 and {
        span.kind for row in rows for span in row.spans
    } >= set(REFERENCE_RULES)
    for row in rows:
        matches = [
            (kind, match, is_valid)
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, row.text)
        ]
        assert [span[:3] for span in row.spans if span.is_base] == [
            (kind, *match.span())
            for kind, match, is_valid in matches
            if is_valid(match[0])
        ]


def test_classifier_detects_additional_pii_without_false_positives(spark):
    docs = documents(spark, list(enumerate([*REDACTIONS, *NON_PII_TEXTS])))
    result = find_personal_data(docs, fit_span_classifier(docs))
    assert dict(
        result.select("text", redact_spans(col("text"), col("spans"))).collect()
    ) == REDACTIONS | dict(zip(NON_PII_TEXTS, NON_PII_TEXTS))


def test_long_runs_and_many_matches_do_not_overflow_stack_or_hang(spark):
    texts = [
        "1" * 100_000,
        "1 " * 50_000,
        "a" * 100_000 + " @",
        "a@" + "b." * 50_000 + "c",
        "x@y.zz " * 3_000,
        "Ab " * 30_000,
    ]
    docs = documents(spark, list(enumerate(texts)))
    result = find_personal_data(docs, fit_span_classifier(documents(spark, [])))
    assert dict(result.select("doc_id", size("spans")).collect()) == dict(
        enumerate([0, 0, 0, 1, 3_000, 0])
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert find_personal_data(docs, fit_span_classifier(docs)).collect() == []
