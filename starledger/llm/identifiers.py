"""Detect email addresses, IP addresses, card numbers and phone numbers in text."""

from __future__ import annotations

import re
from collections.abc import Iterator

from starledger.llm.checksums import passes_luhn
from starledger.llm.spans import Span

# Every identifier contains one of these characters, so texts without them can be skipped.
PREFILTER_PATTERN = "[0-9@]"

_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART_CHAR}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Anchoring to the start of a run finds the same matches in linear instead of quadratic time.
_EMAIL_AT_BOUNDARY = re.compile(f"(?<!{_LOCAL_PART_CHAR}){_EMAIL.pattern}")
_IP_AT_BOUNDARY = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")


def _find_emails(text: str) -> Iterator[re.Match]:
    match = "@" in text and _EMAIL_AT_BOUNDARY.search(text)
    while match:
        yield match
        match = _EMAIL.match(text, match.end()) or _EMAIL_AT_BOUNDARY.search(
            text, match.end()
        )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    return 13 <= len(_extract_digits(value)) <= 19 and passes_luhn(
        _extract_digits(value)
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


# Identifier kind -> (candidate finder, validator, normalizer used to compare mentions).
_DETECTORS = {
    "email": (_find_emails, bool, str.lower),
    "ip": (_IP_AT_BOUNDARY.finditer, _is_ip, str),
    "card": (_CARD.finditer, _is_card, _extract_digits),
    "phone": (_PHONE.finditer, _is_phone, _extract_digits),
}
IDENTIFIER_KINDS = tuple(_DETECTORS)


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, ordered by kind and then start."""
    return [
        Span(kind, *match.span())
        for kind, (find_candidates, is_valid, _) in _DETECTORS.items()
        for match in find_candidates(text)
        if is_valid(match[0])
    ]


def normalize_identifier(text: str, span: Span) -> str:
    """Return the canonical form of the identifier at ``span``, prefixed with its kind."""
    return f"{span.kind}:{_DETECTORS[span.kind][2](text[span.start : span.end])}"
