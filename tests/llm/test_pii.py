"""Tests for PII detection and masking against reference regexes. All addresses and numbers are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.pii import detect_pii, mask_personal_data, mask_spans, find_pii_spans
from tests.helpers import assert_rows
from tests.llm.texts import make_documents_df, make_edge_case_rows


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(digits):
    return (
        sum(
            n if i % 2 == 0 else 2 * n - 9 * (n > 4)
            for i, n in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"a_@.-+ (é🙂0",
    "@b.c",
    "1.",
    "255.",
    "256.",
    "0007",
    "4111 1111 1111 1111",
    "+1 555 0100",
    " order ",
]


@settings(max_examples=2000, deadline=None, database=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_common_pii_types_match_reference_regexes_in_any_context(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [
        span[:3] for span in find_pii_spans(text) if span.kind in REFERENCE_RULES
    ] == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a@example.org_b@example.org", "[EMAIL][EMAIL]"),
        ("pay GB82 WEST 1234 5698 7654 32 now", "pay [IBAN] now"),
        ("pay GB83 WEST 1234 5698 7654 32 now", None),
        ("4111-1111-1111-1112", None),
        ("from 2001:db8::8a2e:7334 at 12:30:45", "from [IPV6] at 12:30:45"),
        ("SSN 078-05-1120", "SSN [SSN]"),
        ("item 078-05-1120", None),
        ("call (202) 555-0143", "call [LOCAL_PHONE]"),
        ("call about order 202-555-0143", None),
        ("call +1 (202) 555-0143", "call [PHONE]"),
        ("root@192.0.2.1", "[EMAIL]"),
    ],
)
def test_masking_depends_on_checksums_and_context(text, expected):
    assert mask_spans(text, find_pii_spans(text)) == (expected or text)


def test_context_raises_or_lowers_score():
    assert [
        find_pii_spans(f"{word} 192.0.2.1")[0].score
        for word in ("version", "see", "host")
    ] == [0.5, 0.7, 1.0]


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a.", "a@", "+1", "-", "a:"])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_pii_spans(f"@ +1{unit * 300_000}.1.1 @")
    assert time.process_time() - start_time < 5


def test_edge_case_rows_are_unchanged_and_offsets_use_code_points(spark):
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), (99, "🙂 a@example.org")]
    )
    assert_rows(
        mask_personal_data(docs_df).select("doc_id", "text"),
        [*make_edge_case_rows(), (99, "🙂 [EMAIL]")],
    )
    detections_df = detect_pii(docs_df.withColumnRenamed("run", "spans"))
    assert_rows(
        detections_df.selectExpr("doc_id", "inline(spans)"), [(99, "email", 2, 15, 0.9)]
    )
    assert detect_pii(make_documents_df(spark, [])).count() == 0
