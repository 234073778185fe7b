"""Detect personal data (PII) in linear time with regular expressions and validation checks."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind is only an optimization: it avoids retrying at every digit of a long number.
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT_PATTERN = re.compile(r"[0-9]")


class Span(NamedTuple):
    """A span of PII of a given kind, from code point offset ``start`` to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    confidence: float = 1.0


def find_pattern_spans(text: str) -> list[Span]:
    """Return the matches that pass validation, ordered by kind and then by start offset.

    Matches are leftmost and do not overlap within a kind. A match that fails validation is not
    retried with a shorter substring.
    """
    spans = list(_find_emails(text))
    if DIGIT_PATTERN.search(text):
        rules = (
            ("ip", IP_PATTERN, _is_ip_address),
            ("card", CARD_PATTERN, _is_card),
            ("phone", PHONE_PATTERN, _is_phone),
        )
        for kind, pattern, is_valid in rules:
            spans += [
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, matching the domain first to avoid rescanning every long word."""
    last_email_end = last_domain_start = 0
    for domain in DOMAIN_PATTERN.finditer(text):
        search_start = max(last_email_end, last_domain_start)
        start = search_start + len(
            text[search_start : domain.start()].rstrip(LOCAL_PART_CHARS)
        )
        last_domain_start = domain.start()
        if start < domain.start():
            last_email_end = domain.end()
            yield Span("email", start, last_email_end)


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(DIGIT_PATTERN.findall(match))]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(DIGIT_PATTERN.findall(match)) <= 15
