"""Regex-based detection of PII in canonical formats."""

import re
from typing import NamedTuple

# In the email and IP patterns, the last alternative consumes a run that cannot start a match.
# Without it, matching would take quadratic time on long runs.
_PATTERNS = {
    "email": r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++",
    "ip": r"([0-9]++(?:\.[0-9]++){3})|[0-9]++",
    "card": r"([0-9](?:[ -]?[0-9])++)",
    "phone": r"(\+[0-9][ ().0-9-]+[0-9])",
}
# Prefilter: skip a pattern if the text contains none of its trigger characters.
_TRIGGER_CHARS = {"email": "@", "ip": "0123456789", "card": "0123456789", "phone": "+"}
_PLAUSIBILITY_PATTERNS = {
    "email": r".+?(@|\Wat\W).{4}",
    "ip": r"([0-9]{1,3}\.){3}[0-9]{1,3}$|([0-9a-f]{0,4}:){3,7}[0-9a-f]{1,4}$",
    "card": r"([^0-9]*+[0-9]){13}",
    "phone": r"([^0-9]*+[0-9]){9}",
    "secret": r"(?=.*[0-9])(?=.*[a-z])\S{16}",
}

PATTERN_KINDS = tuple(_PATTERNS)
KINDS = (*PATTERN_KINDS, "secret")


class Span(NamedTuple):
    """A PII span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str, *, checksum: bool = True) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if any(character in text for character in _TRIGGER_CHARS[kind])
        for match in re.finditer(pattern, text)
        if match[1] and _is_valid(kind, match[1], checksum)
    ]


def is_plausible(kind: str, value: str) -> bool:
    """Return whether ``value`` meets the minimum requirements common to all formats of ``kind``."""
    return (
        re.match(_PLAUSIBILITY_PATTERNS[kind], value, re.IGNORECASE | re.DOTALL)
        is not None
    )


def split_card_span(span: Span, text: str) -> list[Span]:
    """Split a span of consecutive complete card numbers. Other spans are returned unsplit."""
    words = list(re.compile(r"\S+").finditer(text, span.start, span.end))
    if (
        span.kind == "card"
        and len(words) > 1
        and all(is_plausible("card", w[0]) for w in words)
    ):
        return [Span("card", *word.span()) for word in words]
    return [span]


def _is_valid(kind: str, value: str, checksum: bool) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    luhn = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and not (checksum and luhn % 10)
