"""Detect personally identifiable information (PII) in text using anchor-based parsing.

A single Aho-Corasick automaton finds all anchors in one pass: at-signs, URL schemes, digits and
keywords. A parser for each PII type then scans left and right from the anchor to find the value's
boundaries, and the value is validated.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from sluiceway.llm.findings import Span, scan_texts

# A parser takes the text, the anchor's start and end offsets, and the lowest offset it may scan.
# It returns the value's start and end offsets, or None if nothing matches at this anchor.
SpanParser = Callable[[str, int, int, int], "tuple[int, int] | None"]


@dataclass(frozen=True)
class PiiDetector:
    """Detector for one PII type. Invalid matches are dropped and their text is not rescanned."""

    kind: str
    anchors: tuple[str, ...]
    parse: SpanParser
    is_valid: Callable[[str], bool] = bool


def make_anchor_parser(
    left_chars: str, right_pattern: str, min_left_chars: int = 1
) -> SpanParser:
    """Build a parser that extends left over ``left_chars`` and matches ``right_pattern`` at the anchor."""
    allowed_chars = frozenset(left_chars)
    right_regex = re.compile(right_pattern)

    def parse(
        text: str, anchor_start: int, _: int, min_start: int
    ) -> tuple[int, int] | None:
        start = anchor_start
        while start > min_start and text[start - 1] in allowed_chars:
            start -= 1
        match = anchor_start - start >= min_left_chars and right_regex.match(
            text, anchor_start
        )
        return (start, match.end()) if match else None

    return parse


def make_after_keyword_parser(value: str) -> SpanParser:
    """Build a parser that matches ``value`` after a keyword, skipping filler such as `` no.:``."""
    regex = re.compile(
        rf"(?i: ?(?:number|no\b|nr\b))?(?: is)?[ .:#=]{{1,4}}({value})(?!\w)"
    )

    def parse(
        text: str, anchor_start: int, anchor_end: int, _: int
    ) -> tuple[int, int] | None:
        match = not text[anchor_start - 1 : anchor_start].isalnum() and regex.match(
            text, anchor_end
        )
        return match.span(1) if match else None

    return parse


def make_before_keyword_parser(value: str, max_lookbehind: int = 80) -> SpanParser:
    """Build a parser that matches ``value`` directly before a keyword. The span includes the keyword."""
    regex = re.compile(rf"(?<!\w)(?:{value})\Z")

    def parse(
        text: str, anchor_start: int, anchor_end: int, min_start: int
    ) -> tuple[int, int] | None:
        if text[anchor_end : anchor_end + 1].isalnum():
            return None
        match = regex.search(
            text, max(min_start, anchor_start - max_lookbehind), anchor_start
        )
        return (match.start(), anchor_end) if match else None

    return parse


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return (
            not ipaddress.IPv6Address(value).is_reserved
            and len(_extract_digits(value)) > 2
        )
    except ValueError:
        return False


def _is_card_number(value: str) -> bool:
    """Check that the value has 16 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)[::-1]
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    """Check the minimum IBAN length and the ISO 13616 mod-97 checksum."""
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _is_ssn(value: str) -> bool:
    """Check that no segment is all zeros and that the area number is in an issued range."""
    return not re.match("000|666|9|...00|.....0000", _extract_digits(value))


def _digit_suffix_variants(prefix: str) -> tuple[str, ...]:
    return tuple(prefix + digit for digit in string.digits)


def _case_variants(*keywords: str) -> tuple[str, ...]:
    return tuple(
        variant
        for keyword in keywords
        for variant in (keyword, keyword.title(), keyword.upper())
    )


_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_STREET_SUFFIXES = (
    " Street",
    " St.",
    " Avenue",
    " Ave.",
    " Road",
    " Rd.",
    " Lane",
    " Drive",
    " Boulevard",
)

# PII types that can be identified by format alone, without a context keyword.
BASE_DETECTORS = (
    PiiDetector(
        "email", ("@",), make_anchor_parser(_EMAIL_LOCAL_CHARS, f"@{_DOMAIN_PATTERN}")
    ),
    PiiDetector(
        "ip",
        _digit_suffix_variants("."),
        make_anchor_parser(string.digits, r"(?:\.[0-9]+){3}"),
        _is_ipv4,
    ),
    PiiDetector(
        "card",
        _digit_suffix_variants(""),
        make_anchor_parser("", "[0-9](?:[ -]?[0-9])+", 0),
        _is_card_number,
    ),
    PiiDetector(
        "phone",
        _digit_suffix_variants("+"),
        make_anchor_parser("", r"\+[0-9][ ().0-9-]+[0-9]", 0),
        _is_phone,
    ),
)
DETECTORS = (
    *BASE_DETECTORS,
    PiiDetector(
        "spelled_email",
        ("[at]", "(at)", " [at]", " (at)"),
        make_anchor_parser(
            _EMAIL_LOCAL_CHARS,
            r" ?.at. ?[A-Za-z0-9-]+(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]+)+",
        ),
    ),
    PiiDetector(
        "url_login",
        ("://",),
        make_anchor_parser(string.ascii_letters, r"://[^\s/:@]+:[^\s/@]+(?=@)"),
    ),
    PiiDetector(
        "ipv6",
        ("::", *_digit_suffix_variants(":")),
        make_anchor_parser(string.hexdigits + ":", r"[0-9A-Fa-f:]+", 0),
        _is_ipv6,
    ),
    PiiDetector(
        "local_phone",
        _case_variants("tel", "phone", "telephone", "mobile", "fax"),
        make_after_keyword_parser(r"\(?[0-9][ ().0-9/-]{5,22}[0-9]"),
        _is_phone,
    ),
    PiiDetector(
        "iban",
        _case_variants("iban"),
        make_after_keyword_parser(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?:[A-Z0-9]{1,3}| [0-9]{1,3})?"
        ),
        _is_iban,
    ),
    PiiDetector(
        "account",
        _case_variants("account", "acct"),
        make_after_keyword_parser(r"[0-9](?:-?[0-9]){5,19}"),
    ),
    PiiDetector(
        "ssn",
        _case_variants("ssn", "social security"),
        make_after_keyword_parser(r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}"),
        _is_ssn,
    ),
    PiiDetector(
        "street_address",
        _STREET_SUFFIXES,
        make_before_keyword_parser(r"[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]+){1,3}"),
    ),
)


def find_personal_data(
    docs: DataFrame, detectors: Iterable[PiiDetector] = DETECTORS, redact: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, plus ``redacted`` text if ``redact`` is set.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are ordered
    by detector, then by start. Spans of the same kind are leftmost, non-overlapping matches.

    Each row is scanned independently and in full, so null or duplicate IDs and duplicate rows are
    passed through. Null text is treated as empty. Other columns are ignored, and empty input
    returns no rows.
    """
    return scan_texts(docs, partial(personal_spans, detectors=tuple(detectors)), redact)


def personal_spans(
    texts: pa.Array, detectors: tuple[PiiDetector, ...]
) -> list[list[Span]]:
    """Return the PII spans detected in each text."""
    automaton = ahocorasick.Automaton()
    for anchor in {anchor for detector in detectors for anchor in detector.anchors}:
        detector_indices = [
            index
            for index, detector in enumerate(detectors)
            if anchor in detector.anchors
        ]
        automaton.add_word(anchor, (len(anchor), detector_indices))
    automaton.make_automaton()
    return [_detect_spans(text, automaton, detectors) for text in texts.to_pylist()]


def _detect_spans(
    text: str, automaton, detectors: tuple[PiiDetector, ...]
) -> list[Span]:
    matches, min_starts = [], [0] * len(detectors)
    for last_pos, (anchor_length, detector_indices) in automaton.iter(text):
        anchor_start = last_pos + 1 - anchor_length
        for index in detector_indices:
            detector = detectors[index]
            min_start = min_starts[index]
            if anchor_start >= min_start and (
                bounds := detector.parse(text, anchor_start, last_pos + 1, min_start)
            ):
                start, min_starts[index] = bounds
                if detector.is_valid(text[start : min_starts[index]]):
                    matches.append((index, Span(detector.kind, *bounds)))
    return [span for _, span in sorted(matches)]
