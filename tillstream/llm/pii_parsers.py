"""Parsers that expand an anchor into a PII span, and validators for the matched values.

A parser takes the text, the anchor's bounds and ``min_start``, the end of the previous match of the
same kind. It returns the match bounds or ``None``. Only the characters around the anchor are
inspected, so parsing is linear in the text length.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

Bounds = tuple[int, int]
ExpandFn = Callable[[str, int, int, int], Bounds | None]

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_LABEL = "[A-Za-z0-9-]+"

# Separator allowed between a keyword and its value, as in "account no.: ".
_KEYWORD_SEPARATOR = r"(?i: ?(?:number|no|nr|id)\b)?(?i: is)?[ .:#=]{1,4}"


@dataclass(frozen=True)
class PiiParser:
    """Detection rule for one ``kind`` of PII. ``base`` kinds match on format alone; others need a keyword or scheme."""

    kind: str
    anchors: Sequence[str]
    expand: ExpandFn
    is_valid: Callable[[str], bool] = bool
    base: bool = False


def _match_from_anchor(pattern: str) -> ExpandFn:
    """Build a parser that matches ``pattern`` from the start of the anchor."""
    matcher = re.compile(pattern).match
    return (
        lambda text, start, end, min_start: (match := matcher(text, start))
        and match.span()
    )


def _match_around_anchor(
    prefix_chars: str, suffix_pattern: str, least_before: int = 1
) -> ExpandFn:
    """Build a parser that matches a run of ``prefix_chars``, then the anchor, then ``suffix_pattern``."""
    allowed_chars = frozenset(prefix_chars)
    matcher = re.compile(suffix_pattern).match

    def expand(text: str, start: int, end: int, min_start: int) -> Bounds | None:
        match = matcher(text, end)
        if not match:
            return None
        span_start = start
        while span_start > min_start and text[span_start - 1] in allowed_chars:
            span_start -= 1
        return (span_start, match.end()) if start - span_start >= least_before else None

    return expand


def _match_after_anchor(value: str, gap: str = _KEYWORD_SEPARATOR) -> ExpandFn:
    """Build a parser that captures ``value`` after the anchor and ``gap``, ignoring keywords inside longer words."""
    matcher = re.compile(f"{gap}({value})").match

    def expand(text: str, start: int, end: int, min_start: int) -> Bounds | None:
        inside_word = start > 0 and text[start - 1 : start + 1].isalpha()
        return None if inside_word else (match := matcher(text, end)) and match.span(1)

    return expand


def _case_variants(*words: str) -> list[str]:
    return [
        variant
        for word in words
        for variant in {word, word.upper(), word.title(), word.capitalize()}
    ]


def _expand_combinations(*parts: Sequence[str]) -> list[str]:
    return ["".join(combination) for combination in product(*parts)]


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _digit_count_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    # Matches with fewer than three groups are usually slices or scope operators in source code.
    return sum(map(bool, value.split(":"))) >= 3


def _is_card(value: str) -> bool:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(value)
    checksum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_iban(value: str) -> bool:
    """Validate the ISO 13616 checksum: with the first four characters moved to the end, the number is 1 modulo 97."""
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


PARSERS = (
    PiiParser(
        "email",
        ["@"],
        _match_around_anchor(
            _EMAIL_LOCAL_CHARS, rf"{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})+"
        ),
        base=True,
    ),
    PiiParser(
        "ip",
        _expand_combinations(".", string.digits),
        _match_around_anchor(string.digits, r"[0-9]*\.[0-9]+\.[0-9]+"),
        _is_ipv4,
        base=True,
    ),
    PiiParser(
        "card",
        _expand_combinations(string.digits, ["", " ", "-"], string.digits),
        _match_from_anchor("[0-9]+(?:[ -][0-9]+)*"),
        _is_card,
        base=True,
    ),
    PiiParser(
        "phone",
        _expand_combinations("+", string.digits),
        _match_from_anchor(r"\+[0-9][ ().0-9-]+[0-9]"),
        _digit_count_validator(9, 15),
        base=True,
    ),
    PiiParser(
        "masked_email",
        _expand_combinations(["", " "], _case_variants("[at]", "(at)")),
        _match_around_anchor(
            _EMAIL_LOCAL_CHARS,
            rf" ?{_DOMAIN_LABEL}(?:(?:\.|(?i: ?[\[(]dot[\])] ?)){_DOMAIN_LABEL})+",
        ),
    ),
    PiiParser(
        "ipv6",
        _expand_combinations(":", string.hexdigits + ":"),
        _match_around_anchor(
            string.hexdigits, "(?::{0,2}[0-9A-Fa-f]+)*", least_before=0
        ),
        _is_ipv6,
    ),
    PiiParser("url_login", ["://"], _match_after_anchor(r"[^\s/@]+(?=@)", gap="")),
    PiiParser(
        "local_phone",
        _case_variants("tel", "telephone", "phone", "mobile", "fax", "sms"),
        _match_after_anchor(r"\(?[0-9][ ().0-9-]{5,20}[0-9]\b"),
        _digit_count_validator(7, 15),
    ),
    PiiParser(
        "iban",
        _case_variants("iban"),
        _match_after_anchor(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
        ),
        _is_iban,
    ),
    PiiParser(
        "account",
        _case_variants("account", "acct"),
        _match_after_anchor(r"[0-9][0-9 -]{4,24}[0-9]\b"),
        _digit_count_validator(6, 20),
    ),
    PiiParser(
        "ssn",
        _case_variants("ssn", "social security"),
        _match_after_anchor(
            r"(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}\b"
        ),
    ),
    PiiParser(
        "passport",
        _case_variants("passport"),
        _match_after_anchor(r"[A-Z0-9]{6,9}\b"),
        _digit_count_validator(4, 9),
    ),
    PiiParser(
        "street_address",
        _case_variants("address", "lives at", "ship to"),
        _match_after_anchor(
            r"[0-9]{1,5} (?:[A-Z][a-z]+ ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Way|Place)\b"
        ),
    ),
)
