"""Regex-based PII span detection, producing confirmed matches and candidates for classification."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "iban", "national_id", "birth_date", "address", "name")
# Capitalized words that precede a name but are not part of it.
NAME_PREFIXES = (
    "Dear Hello Hi Signed Contact Patient Customer Client Employee Applicant Tenant Nurse Officer "
    "Herr Frau Madame Monsieur Señor Señora"
)


class Span(NamedTuple):
    """The code point range ``[start, end)`` of a text. ``base`` spans need no classification."""

    start: int
    end: int
    kind: str
    base: bool


_LOCAL_PART_CHARS = frozenset(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
# The lookbehind does not change the matches; it only avoids rescanning long runs of digits.
_BASE_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"
_OBFUSCATED_EMAIL = (
    rf"\b[\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,4}}"
)
_NATIONAL_PHONE = (
    r"(?<![\w+.-])\(?[0-9]{3,5}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-])"
)
_DATE = r"\b(?:[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}(?:-[0-9]{2}){2})\b"
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_DAY = "[0-9]{1,2}(?:st|nd|rd|th)?"
_TEXTUAL_DATE = rf"\b(?:{_MONTH}\.? {_DAY},?|{_DAY} {_MONTH}) [0-9]{{4}}\b"
_CAPITALIZED = r"[A-Z][a-zà-öø-ÿ]{1,24}"
_TITLED_NAME = rf"\b(?:Mrs?|Ms|Dr|Prof)\.? ({_CAPITALIZED}(?: {_CAPITALIZED})?)\b"
_NAME_PREFIX = "(?:" + "|".join(["The", *NAME_PREFIXES.split()]) + ") "
_FULL_NAME = rf"\b(?=[A-Z])(?!{_NAME_PREFIX}){_CAPITALIZED}(?: {_CAPITALIZED}){{1,2}}\b"
# (kind, prefilter, pattern). The cheap prefilter matches every text that the pattern matches.
# Patterns favor recall over precision. If a pattern has a capture group, that group is the span.
_CANDIDATE_PATTERNS = (
    ("email", r"[\[(]at[\])]", _OBFUSCATED_EMAIL),
    (
        "ip",
        r":[0-9a-f]{0,4}:",
        r"(?<![\w:])(?:[0-9a-f]{0,4}:){3,7}[0-9a-f]{1,4}(?![\w:])",
    ),
    ("phone", r"[0-9]{3}", _NATIONAL_PHONE),
    (
        "secret",
        r"[0-9]",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]{0,40}[0-9])[A-Za-z0-9_+/-]{20,}+={0,2}",
    ),
    (
        "secret",
        r"(?i)pass",
        r"(?i)\bpass(?:word|wd|phrase)[\"']? ?[:=] ?[\"']?([^\s\"']{6,})",
    ),
    (
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
    ),
    ("national_id", r"[0-9]-[0-9]", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    ("birth_date", r"[0-9][./-][0-9]", _DATE),
    ("birth_date", r" [12][0-9]{3}\b", _TEXTUAL_DATE),
    ("address", r"[0-9] [A-Z]", rf"\b[0-9]{{1,5}}(?: {_CAPITALIZED}){{2,4}}\b"),
    ("name", rf"{_CAPITALIZED}\.? [A-Z]", _TITLED_NAME),
    ("name", rf"{_CAPITALIZED} [A-Z][a-zà-öø-ÿ]", _FULL_NAME),
)


def extract_digits(text: str) -> str:
    """Return only the ASCII digits of a text."""
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Return whether a base pattern match passes validation for its kind."""
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in text.split("."))
        return all(
            len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
        )
    digits = extract_digits(text)
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 10 <= len(digits) <= 15


def scan(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield ``(row index, text, spans)`` for each UTF-8 string with at least one span.

    Base spans are each kind's leftmost non-overlapping matches that pass validation. All other
    spans are candidates, and never overlap a base span.
    """
    strings = texts.view(pa.string())
    prefilters = {prefilter for _, prefilter, _ in _CANDIDATE_PATTERNS} | {"@", "[0-9]"}
    prefilter_masks = {
        prefilter: pc.match_substring_regex(strings, prefilter).to_numpy(
            zero_copy_only=False
        )
        for prefilter in prefilters
    }
    for row_idx in np.flatnonzero(
        np.any(list(prefilter_masks.values()), axis=0)
    ).tolist():
        text = texts[row_idx].as_py().decode(errors="replace")
        spans = list(_find_email_spans(text))
        if prefilter_masks["[0-9]"][row_idx]:
            spans += _find_numeric_spans(text)
        for kind, prefilter, pattern in _CANDIDATE_PATTERNS:
            if prefilter_masks[prefilter][row_idx]:
                matches = re.finditer(pattern, text)
                spans += (
                    Span(*match.span(match.lastindex or 0), kind, False)
                    for match in matches
                )
        if spans:
            yield row_idx, text, _remove_overlaps(spans, len(text))


def _find_email_spans(text: str) -> Iterator[Span]:
    """Find emails by scanning left from each @; matching from every letter would be quadratic."""
    prev_end = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = domain.start()
        while start > prev_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            prev_end = domain.end()
            yield Span(start, prev_end, "email", True)


def _find_numeric_spans(text: str) -> Iterator[Span]:
    for kind, pattern in _BASE_PATTERNS.items():
        for match in pattern.finditer(text):
            valid = is_valid(kind, match[0])
            # A plausible number that fails validation may be a typo, so keep it as a candidate.
            if valid or kind == "ip" or 12 <= len(match[0]) <= 40:
                yield Span(*match.span(), kind, valid)


def _remove_overlaps(spans: list[Span], text_length: int) -> list[Span]:
    base_mask = bytearray(text_length)
    for span in spans:
        if span.base:
            base_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    filtered = {
        span
        for span in spans
        if span.base or base_mask.find(1, span.start, span.end) < 0
    }
    return sorted(
        filtered, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )
