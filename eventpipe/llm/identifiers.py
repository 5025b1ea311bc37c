"""Linear-time detection of email addresses, IP addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_TYPES = ("email", "ip", "card", "phone")
# Every identifier contains one of these characters, so texts without any can be skipped.
PREFILTER_PATTERN = "[0-9@]"

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span in code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return the valid leftmost matches for each of `IDENTIFIER_TYPES`, ordered by type and start.

    Matches of the same type do not overlap. If a match fails validation, no part of it is retried.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _has_valid_octets),
        ("card", _CARD_PATTERN, _is_card_number),
        (
            "phone",
            _PHONE_PATTERN,
            lambda number: 8 <= len(_extract_digits(number)) <= 15,
        ),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def normalize_identifier(span: Span, text: str) -> str:
    """Return the identifier in canonical ``kind:value`` form, ignoring case and digit grouping."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching each domain and scanning backward for the local part.

    Searching for the local part first would take quadratic time on a long run of letters.
    """
    scan_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        scan_start = domain.start()
        if start < domain.start():
            scan_start = domain.end()
            yield Span("email", start, domain.end())


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _has_valid_octets(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_card_number(number: str) -> bool:
    """Return whether the number has 16 to 19 digits and a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(_extract_digits(number))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0
