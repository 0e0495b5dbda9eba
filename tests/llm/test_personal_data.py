import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from kinroll.llm.labelers import find_spans
from kinroll.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    train_span_classifier,
)
from tests.building import collect_sorted
from tests.llm.corpus import make_documents, prose, add_conflicting_columns

# All contact details, numbers and keys in this file are synthetic.
TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    " ",
    "-",
    "+",
    "(",
    "é",
    "1",
    "256",
    "007",
    "1.2.3",
    "4242 4242",
    "00000",
    "\n",
]


def luhn(value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the (kind, start, end) spans matching the reference rules, sorted by start and then rule order."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def redacted(spark, texts) -> list[str]:
    docs = make_documents(spark, texts)
    return [
        text
        for _, text in collect_sorted(
            find_personal_data(docs, train_span_classifier(docs)), "doc_id", "redacted"
        )
    ]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
@example("a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.2.3.4 +4242 4242 4242")
def test_base_spans_match_reference_rules(text):
    actual = [span[:3] for _, span in find_spans(pa.array([text])) if span.is_base()]
    assert sorted(actual) == sorted(base_spans(text))


def test_estimates_reliabilities_from_labeler_agreement():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < reliabilities, labels, -labels) * (
        rng.random((50_000, 4)) < 0.7
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(reliabilities, abs=0.02)


def test_labeler_votes_add_spans_without_false_positives(spark):
    expected = {
        "é ada@example.org, 10.0.0.7 or +44 20 7946 0000": "é [EMAIL], [IP] or [PHONE]",
        "pay with 4242-4242-4242-4242 today": "pay with [CARD] today",
        "write to ada [at] example [dot] org": "write to [EMAIL]",
        "call (555) 010-0199 now": "call [PHONE] now",
        "her SSN is 123-45-6789": "her SSN is [NATIONAL_ID]",
        "account GB82 WEST 1234 5698 7654 32.": "account [IBAN].",
        'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
        "Dear Maria Exampleton, ask Dr. Nobody": "Dear [NAME], ask Dr. [NAME]",
        "she lives at 12 Imaginary Street": "she lives at [ADDRESS]",
    }
    non_pii_texts = [
        "order 1234567890123",
        "version 1.2.3.400",
        "commit 0123456789abcdef0123",
        "General Public License",
    ]
    assert redacted(spark, [*expected, *non_pii_texts]) == [
        *expected.values(),
        *non_pii_texts,
    ]


def test_redacts_cards_next_to_other_digits_and_ignores_invalid_checksums(spark):
    expected = {
        "paid 4012 8888 8888 1881 12/27": "paid [CARD] 12/27",
        "1234567890123456 4012888888881881 next": "1234567890123456 [CARD] next",
    }
    non_pii_texts = ["parcel 4529603461135147 arrived", "serial 5123-4567-8901-2345"]
    assert not any(map(base_spans, [*expected, *non_pii_texts]))
    assert redacted(spark, [*expected, *non_pii_texts]) == [
        *expected.values(),
        *non_pii_texts,
    ]


def test_classifier_generalizes_to_spans_missed_by_labelers(spark):
    unlabeled_text = "Zork Exampleton (nurse)"
    assert redacted(spark, [unlabeled_text]) == [unlabeled_text]
    training_texts = [
        f"signed {first_name} {word.title()} (nurse)"
        for first_name in ("Maria", "John")
        for word in prose(1, 100)
    ]
    assert redacted(spark, [unlabeled_text, *training_texts])[0] == "[NAME] (nurse)"


def test_scans_long_repetitive_text_in_linear_time_without_truncation(spark):
    repetitive_text = " ".join(
        ["a" * 300_000, "7" * 300_000 + ".1.1.1", "+1" + "(" * 300_000, "Aa " * 100_000]
    )
    repetitive_text += " [at] x-" * 30_000
    assert redacted(spark, [f"{repetitive_text} ada@example.org"]) == [
        f"{repetitive_text} [EMAIL]"
    ]


def test_handles_edge_case_rows_and_overlapping_base_spans(spark):
    docs = add_conflicting_columns(
        make_documents(spark, [None, "", "1.2.3.4@a.b", "1.2.3.4@a.b"], [None, 2, 3, 3])
    )
    result_df = find_personal_data(docs, train_span_classifier(docs))
    rows = [
        (row.doc_id, [span[:4] for span in row.spans], row.redacted)
        for row in result_df.orderBy("doc_id").collect()
    ]
    assert (
        rows
        == [(None, [], None), (2, [], "")]
        + [(3, [("email", 0, 11, True), ("ip", 0, 7, True)], "[EMAIL]")] * 2
    )
    assert (
        sorted(result_df.columns) == sorted(docs.columns) and redacted(spark, []) == []
    )
