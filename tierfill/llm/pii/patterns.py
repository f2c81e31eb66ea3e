"""Detect PII that is identifiable by format alone. Every search is linear in the text length."""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
# Prefilter: every span of a base kind contains at least one of these characters.
BASE_CUE = "[0-9@]"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text range in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Find email and IPv4 addresses, card numbers and international phone numbers.

    Each kind uses its leftmost non-overlapping matches. A match that fails validation is dropped,
    and its substrings are not retried. Spans of different kinds may overlap.
    """
    return [
        *_find_emails(text),
        *_find_valid_spans("ip", _IP, text, _is_ipv4_address),
        *_find_valid_spans("card", _CARD, text, _is_card_number),
        *_find_valid_spans(
            "phone", _PHONE, text, lambda match: 9 <= len(extract_digits(match)) <= 15
        ),
    ]


def extract_digits(value: str) -> str:
    """Return the ASCII digits in ``value``."""
    return re.sub("[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends with a valid Luhn check digit."""
    terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by anchoring on ``@``, since matching from the left rescans long letter runs."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _find_valid_spans(
    kind: str, pattern: re.Pattern, text: str, is_valid: Callable[[str], bool]
) -> Iterator[Span]:
    return (
        Span(kind, *match.span())
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )


def _is_ipv4_address(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = extract_digits(match)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)
