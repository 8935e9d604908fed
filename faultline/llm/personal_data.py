"""Detect PII in a text: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Mapping
from typing import NamedTuple


class Mention(NamedTuple):
    """A span of PII of a given kind. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_mentions(
    text: str, extra_patterns: Mapping[str, str] | None = None
) -> list[Mention]:
    """Return each kind's leftmost matches that pass validation, ordered by start and then kind.

    Matches of different kinds may overlap. An invalid match is dropped, and no part of it is rescanned.
    ``extra_patterns`` maps additional kinds, such as patient names, to regular expressions.
    """
    mentions = [
        Mention(kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _PII_DETECTORS.items()
        if any(char in text for char in prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    for kind, pattern in (extra_patterns or {}).items():
        mentions += [
            Mention(kind, *match.span())
            for match in re.finditer(pattern, text)
            if match[0]
        ]
    return sorted(mentions, key=lambda mention: mention.start)


def normalise_mention(text: str, mention: Mention) -> str:
    """Return a canonical key for a mention, independent of spacing and case."""
    value = text[mention.start : mention.end]
    return f"{mention.kind}:{_extract_digits(value) if mention.kind in ('card', 'phone') else value.lower()}"


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ipv4_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    """Return whether the text has 14 to 19 digits that pass the Luhn check."""
    digits = [int(digit) for digit in reversed(_extract_digits(text))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


# Maps each kind to its prefilter characters (a valid match contains at least one), pattern and validator.
# The email and IP patterns also match a bare prefix, which the validator then rejects. This way a long
# run of letters or digits is scanned once instead of being retried from every position.
_PII_DETECTORS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: "@" in text,
    ),
    "ip": (
        "0123456789",
        re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"),
        lambda text: "." in text and _is_ipv4_address(text),
    ),
    "card": ("0123456789", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
    ),
}

BASE_PII_KINDS = tuple(_PII_DETECTORS)
