"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tablefeed.llm import jobs
from tablefeed.llm.pii import CORE_KINDS, PiiScanner, redact, with_pii_spans
from tests.llm.corpus import EDGE_CASE_ROWS, documents, load_sample_documents
from tests.support import to_multiset, data_dir


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(extract_digits(str(digit << position % 2)))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_pii_by_regex(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_core_pii_kinds_match_reference_regexes_on_fuzzed_text():
    fragments = [
        *"0123456789..@@+ -()ab😀é\n٣",
        "4111 1111 1111 1111",
        "10.0.",
        "256.",
        "a@b.c",
        "+1 555",
        "0000",
    ]
    scanner, seen_kinds = PiiScanner(), set()
    for seed in range(8000):
        text = "".join(random.Random(seed).choices(fragments, k=25))
        expected = find_pii_by_regex(text)
        assert [
            span for span in scanner.spans(text) if span.kind in CORE_KINDS
        ] == expected, text
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(CORE_KINDS)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "pay GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("BE68 5390 0754 7034 BANK", [("iban", "BE68 5390 0754 7034")]),
        ("GB83 WEST 1234 5698 7654 32", []),
        ("SSN: 123-45-6789, ssn 000-12-3456", [("ssn", "123-45-6789")]),
        ("Account no. 12345678, account for 1234567", [("account", "12345678")]),
        (
            "+1 (555) 555-0100 4111111111111111",
            [("tel", "+1 (555) 555-0100"), ("account", "4111111111111111")],
        ),
        (
            "Phone: (555) 555-0100, tel:5550100",
            [("tel", "(555) 555-0100"), ("tel", "5550100")],
        ),
        (
            "ftp://ann:open-sesame@files/ http://host:80/@x",
            [("login", "ann:open-sesame")],
        ),
        (
            'API_KEY = "0123abcd" password=hunter22 a password is due',
            [("secret", "0123abcd"), ("secret", "hunter22")],
        ),
        ("AKIA" + "X" * 16 + " and ASIA", [("secret", "AKIA" + "X" * 16)]),
    ],
)
def test_detects_additional_pii_kinds(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in PiiScanner().spans(text)
    ] == expected


@pytest.mark.parametrize(
    "unit", ["1", "1.", "1 ", "a", "@", "a@", "+1", "://", "token=", "AB12"]
)
def test_scans_repeated_anchors_in_linear_time(unit):
    assert len(PiiScanner().spans(unit * 100_000)) <= 25_000


def test_job_matches_reference_regexes(spark):
    texts = {row["doc_id"]: row["text"] for row in load_sample_documents("sf0.01")}
    rows = jobs.personal_data(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len(texts) and any(row.n_card for row in rows)
    for row in rows:
        spans = find_pii_by_regex(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in CORE_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_redaction_merges_overlapping_spans_and_preserves_edge_case_rows(spark):
    pii_row = (20, "😀 Mail ann@10.0.0.1.example, or call +1 555 555 0100.")
    expected_df = documents(
        spark, [*EDGE_CASE_ROWS, (20, "😀 Mail <EMAIL>, or call <PHONE>.")]
    )
    assert to_multiset(
        redact(documents(spark, [*EDGE_CASE_ROWS, pii_row]))
    ) == to_multiset(expected_df)
    assert [
        row.pii_spans
        for row in with_pii_spans(documents(spark, EDGE_CASE_ROWS)).collect()
    ] == [[]] * len(EDGE_CASE_ROWS)


def test_empty_table(spark):
    assert redact(with_pii_spans(documents(spark, []))).collect() == []
