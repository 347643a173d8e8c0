"""Anchor-based detection and redaction of personally identifiable information (PII).

A single Aho-Corasick pass over a text finds the anchors: at-signs, plus signs, digits, URL schemes and
keywords such as "password". At each anchor, a small parser finds the boundaries of one kind of value and
validates it. Each parser resumes after the input it consumed, so runtime is linear in the text length.

The core kinds are ``email``, ``ip``, ``card`` and ``phone``. Each is the leftmost-longest match of its
pattern, and a match that fails validation is discarded entirely. The additional kinds are:

- ``account``: a card number inside a longer run of digits, or the number after an account keyword;
- ``tel``: a phone number followed by extra digits, or one after ``tel:`` or another phone keyword;
- ``iban``, ``ssn``: an IBAN with a valid checksum, a social security number after an SSN keyword;
- ``login``: the username and password in a URL;
- ``secret``: the value assigned to a password, key or token, or a key with a well-known prefix.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.llm.arrays import iter_string_slices

CORE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CORE_KINDS, "account", "tel", "iban", "ssn", "login", "secret")
SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
ADDRESS_TAIL = re.compile(r"(?:\.[0-9]+){3}")
DIGIT_RUN = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
CARD_LAYOUT = re.compile(
    r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"
)
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(
    r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
)

# Patterns for the optional text between a keyword and its value, and for the values themselves.
LABEL = r"(?i:[ .:#]{0,3}(?:number|no|nr|is)?[ .:#]{0,3})"
ASSIGNED_SECRET = re.compile(r"""["']? {0,3}[:=] {0,3}["']?(?P<value>[^\s"']{6,})""")
LOGIN = re.compile(r"(?P<value>[^\s:/?#@]{1,128}:[^\s/?#@]{1,128})@")
LOCAL_PHONE = re.compile(
    LABEL + r"(?P<value>\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14})(?![0-9])"
)
ACCOUNT_NUMBER = re.compile(LABEL + r"(?P<value>[0-9](?:[ -]?[0-9]){5,19})(?![0-9])")
SOCIAL_SECURITY_NUMBER = re.compile(
    LABEL
    + r"(?P<value>(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4})(?![0-9])"
)
PREFIXED_KEY = re.compile(
    r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|(?:xox[abp]-|sk_live_)[\w-]{16,}"
)

# Word anchors. Keywords are also matched in upper case and title case.
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
    "access_key",
    "secret_key",
)
PHONE_KEYWORDS = ("tel:", "tel.", "phone", "mobile", "fax")
ACCOUNT_KEYWORDS = ("account", "acct")
SOCIAL_SECURITY_KEYWORDS = ("ssn", "social security")
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "ghp_",
    "gho_",
    "ghu_",
    "ghs_",
    "ghr_",
    "xoxa-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


# A parser takes the text, the anchor's start and end offsets, and the end offset of its previous match.
# It returns the offset to resume from and the matched spans.
Parser = Callable[[str, int, int, int], tuple[int, list[Span]]]


def with_pii_spans(documents: DataFrame) -> DataFrame:
    """Add ``pii_spans``: the (kind, start, end) of each match, as code point offsets with an exclusive end.

    Spans are sorted by start, then by kind in ``KINDS`` order; spans of different kinds may overlap.
    All rows are preserved, including duplicates. A null or empty text has no spans, and empty input
    produces an empty result.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner()
        for texts in iter_string_slices(batches):
            yield pa.array([scanner.spans(text or "") for text in texts], SPANS_TYPE)

    return documents.withColumn("pii_spans", detect_spans("text"))


def redact(documents: DataFrame) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder such as ``<EMAIL>``, merging overlapping matches.

    All rows and other columns are preserved, a null text stays null, and empty input produces an empty result.
    """

    @F.arrow_udf("string")
    def redact_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner()
        for texts in iter_string_slices(batches):
            yield pa.array(
                [text and _replace(text, scanner.spans(text)) for text in texts],
                pa.string(),
            )

    return documents.withColumn("text", redact_texts("text"))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


class PiiScanner:
    """Finds PII using an Aho-Corasick automaton that maps each anchor to its parsers."""

    def __init__(self) -> None:
        parsers_by_anchor: dict[str, list[Parser]] = defaultdict(list)
        for parser, anchors in (
            (_parse_email, ["@"]),
            (_parse_phone, ["+"]),
            (_parse_ip_address, string.digits),
            (_parse_card, string.digits),
            (_parse_iban, string.digits),
            (_parse_prefixed_key, KEY_PREFIXES),
            (_make_keyword_parser("login", LOGIN), ["://"]),
            (
                _make_keyword_parser("secret", ASSIGNED_SECRET),
                _case_variants(SECRET_KEYWORDS),
            ),
            (_make_keyword_parser("tel", LOCAL_PHONE), _case_variants(PHONE_KEYWORDS)),
            (
                _make_keyword_parser("account", ACCOUNT_NUMBER),
                _case_variants(ACCOUNT_KEYWORDS),
            ),
            (
                _make_keyword_parser("ssn", SOCIAL_SECURITY_NUMBER),
                _case_variants(SOCIAL_SECURITY_KEYWORDS),
            ),
        ):
            for anchor in anchors:
                parsers_by_anchor[anchor].append(parser)
        self._automaton = ahocorasick.Automaton()
        for anchor, parsers in parsers_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), parsers))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        matches: set[Span] = set()
        resume_offsets: dict[Parser, int] = defaultdict(int)
        for last_index, (length, parsers) in self._automaton.iter(text):
            start = last_index + 1 - length
            for parser in parsers:
                if start >= resume_offsets[parser]:
                    resume_offsets[parser], spans = parser(
                        text, start, last_index + 1, resume_offsets[parser]
                    )
                    matches.update(spans)
        return sorted(
            matches, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
        )


def _parse_email(text: str, at: int, after: int, floor: int) -> tuple[int, list[Span]]:
    start = at
    while start > floor and text[start - 1] in MAILBOX_CHARACTERS:
        start -= 1
    domain = DOMAIN.match(text, after) if start < at else None
    return (
        (domain.end(), [Span("email", start, domain.end())]) if domain else (after, [])
    )


def _parse_ip_address(
    text: str, start: int, after: int, floor: int
) -> tuple[int, list[Span]]:
    end = DIGITS.match(text, start).end()
    tail = ADDRESS_TAIL.match(text, end)
    if not tail:
        return end, []
    octets = [octet.lstrip("0") for octet in text[start : tail.end()].split(".")]
    is_valid = all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)
    return tail.end(), [Span("ip", start, tail.end())] if is_valid else []


def _parse_card(
    text: str, start: int, after: int, floor: int
) -> tuple[int, list[Span]]:
    digit_run = DIGIT_RUN.match(text, start)
    if _is_card_number(digit_run[0]):
        return digit_run.end(), [Span("card", *digit_run.span())]
    candidates = CARD_LAYOUT.finditer(text, *digit_run.span())
    return digit_run.end(), [
        Span("account", *match.span())
        for match in candidates
        if _is_card_number(match[0])
    ]


def _is_card_number(candidate: str) -> bool:
    """Return whether the candidate has 14 to 19 digits and passes the Luhn check."""
    digits = candidate.replace(" ", "").replace("-", "")
    if not 14 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _parse_phone(
    text: str, start: int, after: int, floor: int
) -> tuple[int, list[Span]]:
    match = PHONE.match(text, start)
    if not match:
        return after, []
    digit_count, spans = 0, []
    for group in DIGITS.finditer(text, *match.span()):
        digit_count += len(group[0])
        if 10 <= digit_count <= 15 and group.end() == match.end():
            return match.end(), [Span("phone", *match.span())]
        if 10 <= digit_count <= 15 and not spans:
            spans = [Span("tel", start, group.end())]
    return match.end(), spans


def _parse_iban(
    text: str, check_digits: int, after: int, floor: int
) -> tuple[int, list[Span]]:
    """Parse an IBAN anchored at its first check digit.

    The match may include a trailing uppercase word, so shorter candidates are also tried.
    """
    match = IBAN.match(text, check_digits - 2) if check_digits >= 2 else None
    candidate = match[0] if match else ""
    while len(compact := candidate.replace(" ", "")) >= 15:
        if (
            int(
                "".join(
                    str(int(character, 36)) for character in compact[4:] + compact[:4]
                )
            )
            % 97
            == 1
        ):
            end = match.start() + len(candidate)
            return end, [Span("iban", match.start(), end)]
        candidate = candidate.rpartition(" ")[0]
    return DIGITS.match(text, check_digits).end(), []


def _parse_prefixed_key(
    text: str, start: int, after: int, floor: int
) -> tuple[int, list[Span]]:
    match = PREFIXED_KEY.match(text, start)
    return (match.end(), [Span("secret", *match.span())]) if match else (after, [])


def _make_keyword_parser(kind: str, pattern: re.Pattern) -> Parser:
    def parse(text: str, start: int, after: int, floor: int) -> tuple[int, list[Span]]:
        match = pattern.match(text, after)
        return (
            (match.end(), [Span(kind, *match.span("value"))]) if match else (floor, [])
        )

    return parse


def _case_variants(keywords: tuple[str, ...]) -> set[str]:
    return {
        variant
        for word in keywords
        for variant in (word, word.upper(), word.capitalize(), word.title())
    }


def _replace(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], f"<{span.kind.upper()}>"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])
