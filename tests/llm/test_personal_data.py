"""PII detection tests. All names, addresses and numbers are synthetic or taken from published examples."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from cartlake.llm.personal_data import Reliabilities, SpanClassifier, find_personal_data
from cartlake.llm.personal_labelers import BASE_ENTITY_TYPES, Candidate, find_base_spans
from cartlake.llm.spans import Span
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    deterministic_settings,
)

FRAGMENTS = [
    *"a1_@.+- ()é²\n",
    "@b.c",
    "255",
    "256",
    "007",
    ".1.2",
    "4111",
    "1111",
    "4111 1111 1111 1111",
    "+49 ",
]
PII_EXAMPLES = {
    "name": ("Signed by Dr {} on Monday.", "Maria Schneider"),
    "address": ("They live at {} now.", "12 Maple Street"),
    "birth_date": ("The patient was born on {} in town.", "04/07/1981"),
    "national_id": ("SSN: {}.", "219-09-9999"),
    "iban": ("Pay to account {} today.", "DE89 3704 0044 0532 0130 00"),
    "local_phone": ("Please call {} soon.", "(202) 555-0143"),
    "spelled_email": ("Write to {} instead.", "someone [at] example [dot] org"),
}
NON_PII_EXAMPLES = [
    "Licensed under the General Public License, version 3.",
    "It was released on 2021-03-04 in New York.",
    "The order 000-12-3456 has 12 Large Boxes.",
    "Part AB12 3456 7890 1234 is sold out.",
    "The Great Wall is long, and so is Route Sixty.",
]


def reference_base_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def run_pii_scan(spark, rows) -> list[tuple]:
    results = collect_rows(
        find_personal_data(documents(spark, rows)).select(
            "doc_id", "text", "personal_data"
        )
    )
    return [
        (*row, [(span["kind"], span["start"], span["end"]) for span in spans])
        for *row, spans in results
    ]


@deterministic_settings
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
@example("a@b.c_d@e.f 1.2.3.4.5.6.7.8 256.1.1.1.1 0000001.2.3.4")
def test_base_spans_match_reference_regexes(text):
    assert [span[:3] for span in find_base_spans(text)] == reference_base_spans(text)


def test_scan_preserves_base_spans_and_handles_long_runs_in_linear_time(spark):
    rng = random.Random(0)
    rows = [(doc_id, "".join(rng.choices(FRAGMENTS, k=60))) for doc_id in range(300)]
    expected = [(doc_id, reference_base_spans(text)) for doc_id, text in rows] + [
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert {kind for _, spans in expected for kind, _, _ in spans} == set(
        BASE_ENTITY_TYPES
    )
    rows += [*EDGE_CASE_ROWS, (300, f"{'a' * 300_000} {'1' * 300_000}.1.1.1 x@y.z")]
    actual = [
        (doc_id, [span for span in spans if span[0] in BASE_ENTITY_TYPES])
        for doc_id, _, spans in run_pii_scan(spark, rows)
    ]
    assert_same_rows(actual, [*expected, (300, [("email", 600_008, 600_013)])])


def test_trained_classifiers_detect_pii_without_false_positives(spark):
    sentences = [
        template.format(value) for template, value in PII_EXAMPLES.values()
    ] + NON_PII_EXAMPLES
    texts = [
        f"{generate_text(seed, 9)}. {sentence} {generate_text(-seed, 9)}"
        for seed, sentence in enumerate(sentences * 12)
    ]
    span_counts = Counter(
        (kind, text[a:b])
        for _, text, spans in run_pii_scan(spark, enumerate(texts))
        for kind, a, b in spans
    )
    assert span_counts == {
        (kind, value): 12 for kind, (_, value) in PII_EXAMPLES.items()
    }


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.65, 0.85])
    coverage = np.array([1, 0.9, 0.6])
    labels = np.where(rng.random((50_000, 1)) < 0.4, 1, -1)
    votes = np.where(rng.random((50_000, 3)) < accuracies, labels, -labels) * (
        rng.random((50_000, 3)) < coverage
    )
    estimate = Reliabilities.estimate(Counter(map(tuple, votes.tolist())))
    assert estimate.share == pytest.approx(0.4, abs=0.03)
    assert estimate.accuracies == pytest.approx(accuracies, abs=0.03)


def test_classifier_learns_feature_not_used_by_labelers():
    examples = [((1, 1, 1), ["before=herrn"])] * 100 + [
        ((-1, -1, 0), ["before=firma"])
    ] * 100
    classifier = SpanClassifier.train(
        Reliabilities.estimate(Counter(votes for votes, _ in examples)), examples
    )
    probabilities = [
        classifier.chance(Candidate(Span("name", 0, 1), (0, 0, 0), features))
        for _, features in examples[::100]
    ]
    assert probabilities[0] > 2 * probabilities[1]


def test_empty_input_returns_no_rows(spark):
    assert run_pii_scan(spark, []) == []
