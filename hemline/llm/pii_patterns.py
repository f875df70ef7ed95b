"""Regex-based detection of structured PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A PII entity of the given kind at offsets ``start:end``."""

    kind: str
    start: int
    end: int


def _extract_digits(match: re.Match) -> list[int]:
    return [byte - ord("0") for byte in re.sub(rb"[^0-9]", b"", match[0])]


def _is_ip_address(match: re.Match) -> bool:
    octets = [octet.lstrip(b"0") or b"0" for octet in match[0].split(b".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The regex and match validator for each kind of PII. The optional domain and the lookbehind do not affect
# the results: they prevent the search from restarting at every character of a long run.
PATTERNS = {
    "email": (
        re.compile(rb"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1],
    ),
    "ip": (re.compile(rb"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_ip_address),
    "card": (re.compile(rb"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (
        re.compile(rb"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}

UNBROKEN_NUMBER = re.compile(rb"[0-9]{13,}")

# A text must contain at least one of these bytes to have a valid match.
PREFILTER_BYTES = b"@0123456789"


def find_pattern_spans(text: bytes) -> list[Span]:
    """Return the byte spans of each pattern's leftmost, non-overlapping valid matches, grouped by kind."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match)
    ]


def find_adjacent_spans(text: bytes, known_spans: list[Span]) -> list[Span]:
    """Find PII missed because it adjoins another number, by repeatedly zeroing out matched spans and rescanning."""
    masked_text = bytearray(text)
    spans = []
    new_spans = known_spans
    while True:
        for _, start, end in new_spans:
            masked_text[start:end] = bytes(end - start)
        new_spans = find_pattern_spans(masked_text) if new_spans else []
        new_spans = new_spans or [
            Span("card", *match.span())
            for match in UNBROKEN_NUMBER.finditer(masked_text)
            if _is_card_number(match)
        ]
        if not new_spans:
            return spans
        spans += new_spans
