"""Tests for PII detection. All names, addresses, numbers and credentials are synthetic."""

import random

import numpy as np
import pytest

from starloom.llm.label_model import estimate_reliabilities, fit_classifier, soft_labels
from starloom.llm.personal_data import PersonalDataDetector
from tests.llm.brute_force import reference_spans
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal, get_executed_plan

FRAGMENTS = [
    *"0123456789 .-+@()_a\n🧿",
    "4111111111111111",
    "4111 1111 1111 1111",
    "255.",
    "256.",
    "0.1",
    "x.io",
    "+1 ",
]

PII_EXAMPLES = {
    "Write to jo [at] example [dot] com today": [
        ("email", "jo [at] example [dot] com")
    ],
    "Call (555) 014-2398 after six": [("phone", "(555) 014-2398")],
    "Reach us on +1 (555) 014-2398.": [("phone", "+1 (555) 014-2398")],
    "Her SSN is 219-09-9999.": [("ssn", "219-09-9999")],
    "Pay to DE89 3704 0044 0532 0130 00 by Friday": [
        ("iban", "DE89 3704 0044 0532 0130 00")
    ],
    "Paid by Amex 3782 822463 10005": [("card", "3782 822463 10005")],
    'token = "9c8b45435718dcc700c184a7e303cdc64c6a8f7f"': [
        ("secret", "9c8b45435718dcc700c184a7e303cdc64c6a8f7f")
    ],
    "Dear Maria Kowalczyk, meet Dr. Ngozi Okafor.": [
        ("name", "Maria Kowalczyk"),
        ("name", "Ngozi Okafor"),
    ],
    "She lives at 12 Old Mill Road with a cat": [("address", "12 Old Mill Road")],
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "In 1999 about 12 000 people saw the Northern Lights.",
    "Fixed in commit 9c8b45435718dcc700c184a7e303cdc64c6a8f7f and build 10.0.19041.1288",
    "ISBN 978-3-16-148410-1, printed 2021-03-04 on George Street",
    "Your order 4111111111111112 has shipped",
]


def test_base_spans_match_reference_regexes_on_edge_case_and_fuzzed_rows(spark):
    rng = random.Random(0)
    fuzzed = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(600)]
    ambiguous = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0001.02.3.000255",
        "300.1.1.1.1",
        "+4111111111111111",
        "1.1.1.1@a.b",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(fuzzed + ambiguous), *[(None, "🧿 a@b.c")] * 2]
    spans_df = PersonalDataDetector(documents(spark, rows)).spans()
    actual = [
        (row[0], sorted((span.kind, *span[:2]) for span in row.spans if span.is_base))
        for row in spans_df.collect()
    ]
    assert_rows_equal(
        actual, [(doc_id, sorted(reference_spans(text))) for doc_id, text, *_ in rows]
    )
    assert {kind for _, spans in actual for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert "Python" not in get_executed_plan(spans_df)


def test_label_model_detects_additional_pii_and_ignores_hard_negatives_and_long_runs(
    spark,
):
    long_runs = [
        "1" * 200_000,
        "a" * 200_000 + " @",
        "1 " * 100_000,
        "+1" + "(" * 100_000,
        "Ab " * 5_000,
    ]
    long_email = "a@" + "b." * 50_000 + "c"
    expected = (
        PII_EXAMPLES
        | {text: [] for text in NON_PII_TEXTS + long_runs}
        | {long_email: [("email", long_email)]}
    )
    spans_by_doc = dict(
        PersonalDataDetector(documents(spark, enumerate(expected))).spans().collect()
    )
    for doc_id, (text, spans) in enumerate(expected.items()):
        assert [
            (span.kind, text[span.start : span.end]) for span in spans_by_doc[doc_id]
        ] == spans, text[:80]


def test_estimates_reliabilities_without_labels_and_classifier_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.65, 0.6, 0.6])
    labels = rng.choice([-1, 1], 20_000)
    votes = (
        labels[:, None]
        * np.where(rng.random((20_000, 5)) < accuracies, 1, -1)
        * (rng.random((20_000, 5)) < 0.8)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    reliabilities = estimate_reliabilities(patterns, counts)
    assert reliabilities == pytest.approx(accuracies, abs=0.03)
    weights = fit_classifier(
        patterns, soft_labels(patterns, reliabilities), counts, np.zeros(5)
    )
    assert (
        np.mean((votes @ weights > 0) == (labels > 0))
        > np.mean((votes.sum(axis=1) > 0) == (labels > 0)) + 0.04
    )


def test_empty_input(no_docs):
    detector = PersonalDataDetector(no_docs)
    assert_rows_equal(detector.spans(), [])
    assert set(detector.reliabilities.values()) == {0.8}
