"""Regex detection of PII in standard formats, with format and checksum validation."""

import re
from collections.abc import Callable, Iterator

# This order determines the output order of spans. Only the first four types have a regex.
PII_TYPES = ("email", "ip", "card", "phone", "ssn", "iban")
# Every match contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

# A match only counts if it captures the "found" group. Consuming a non-matching run in one step avoids rescanning
# long runs from every character position.
_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?P<found>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
    ),
    "ip": re.compile(r"[0-9][0-9]*+(?P<found>(?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9](?P<found>(?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+(?P<found>[0-9][ ().0-9-]+[0-9])"),
}


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if "0" <= character <= "9"]


def _is_email(value: str) -> bool:
    for word, symbol in (("at", "@"), ("dot", ".")):
        value = re.sub(rf"(?i) ?[\[(]{word}[\])] ?| {word} ", symbol, value)
    match = _PATTERNS["email"].fullmatch(value)
    return bool(match and match["found"])


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_ip(value: str) -> bool:
    if ":" in value:
        return (
            re.fullmatch(r"(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}", value)
            is not None
        )
    octets = value.split(".")
    return len(octets) == 4 and all(
        re.fullmatch(r"0*(?:1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])", octet)
        for octet in octets
    )


def _is_iban(value: str) -> bool:
    match = re.fullmatch(r"([A-Z]{2}[0-9]{2})([A-Z0-9]{11,30})", value.replace(" ", ""))
    return (
        match is not None
        and int("".join(str(int(character, 36)) for character in match[2] + match[1]))
        % 97
        == 1
    )


_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": _is_email,
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda value: 9 <= len(_extract_digits(value)) <= 15,
    "ssn": lambda value: len(_extract_digits(value)) == 9,
    "iban": _is_iban,
}


def is_plausible(pii_type: str, value: str) -> bool:
    """Return whether ``value`` passes the validator for ``pii_type``.

    Email addresses need an "@" and a ".", either of which may be spelled out. IP addresses need IPv4 octets up to 255
    or IPv6 hex groups. Card numbers need 13 to 19 digits and a valid Luhn checksum, phone numbers 9 to 15 digits,
    social security numbers 9 digits, and IBANs valid check digits.
    """
    return _VALIDATORS[pii_type](value)


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the PII type, start and end of each regex's leftmost non-overlapping matches that pass validation."""
    for pii_type, pattern in _PATTERNS.items():
        if pii_type != "email" or "@" in text:
            for match in pattern.finditer(text):
                if match["found"] and is_plausible(pii_type, match[0]):
                    yield pii_type, *match.span()
