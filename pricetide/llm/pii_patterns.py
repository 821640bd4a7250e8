"""Regex patterns for PII in standard formats, with validation to filter out false positives.

Every search runs in linear time, even on text that is one long run of letters or digits.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC_PATTERNS = {
    # The lookbehind only lets a match start at the first digit of a run, where the leftmost match would start anyway.
    "ip": re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_LOOSE_EMAIL_PATTERN = re.compile(
    r"[^@\s]+?(?:@| ?[\[(]at[\])] ?)[\w-]+(?:\.[\w-]+)+", re.IGNORECASE
)
_DIGITS_PATTERN = re.compile(r"[0-9]+")


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost matches that pass validation, ordered by kind and position. Different kinds may overlap."""
    numeric_spans = (
        Span(kind, *match.span())
        for kind, pattern in _NUMERIC_PATTERNS.items()
        for match in pattern.finditer(text)
    )
    return [
        *_find_emails(text),
        *(
            span
            for span in numeric_spans
            if is_plausible(span.kind, text[span.start : span.end])
        ),
    ]


def is_plausible(kind: str, value: str) -> bool:
    """Check whether ``value`` is plausible for ``kind`` in any format. Kinds outside ``PII_KINDS`` always pass."""
    digit_groups = _DIGITS_PATTERN.findall(value)
    number = "".join(digit_groups)
    match kind:
        case "email":
            return _LOOSE_EMAIL_PATTERN.fullmatch(value) is not None
        case "ip":
            return len(digit_groups) == 4 and all(
                len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
                for octet in digit_groups
            )
        case "card":
            return 13 <= len(number) <= 19 and _passes_luhn(number)
        case "phone":
            return 9 <= len(number) <= 15
    return True


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part, stopping at the previous address or ``@``."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()


def _passes_luhn(number: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(number))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0
