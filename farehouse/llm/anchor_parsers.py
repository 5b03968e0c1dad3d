"""Parsers that expand an anchor match into a PII span and validate it.

Each takes the text, the anchor's start and end offsets (``at`` and ``after``), and ``floor``, the
offset up to which its previous match consumed the text. It returns the parsed span, valid or not,
or ``None`` if nothing matched. No parser backtracks, so run time is linear in the text length.
"""

from __future__ import annotations

import ipaddress
import string
from typing import NamedTuple

DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_letters)
_ALPHANUMERIC = DIGITS | _LETTERS
_MAILBOX_CHARS = _ALPHANUMERIC | set("._%+-")
_HOST_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_PHONE_CHARS = DIGITS | set(" ().-")
_USER_INFO_CHARS = _ALPHANUMERIC | set("-._~%!$&'()*+,;=:")
_SECRET_CHARS = _ALPHANUMERIC | set("-_./+=!@#$%^&*~")
_IPV6_CHARS = frozenset(string.hexdigits + ":.")
_IBAN_CHARS = DIGITS | set(string.ascii_uppercase)
_KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")
_GROUP_SEPARATORS = frozenset(" -")
_STREET_NAME_CHARS = _ALPHANUMERIC | set("'-.")


class ParseResult(NamedTuple):
    """The span of text consumed by a parser, and whether it passed validation."""

    start: int
    end: int
    valid: bool


def email(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    """Parse a local part before the anchor and a domain of two or more labels after it."""
    start = _scan_backward(text, at, _MAILBOX_CHARS, floor)
    labels, end = _groups(text, after, _HOST_LABEL_CHARS, ".")
    return ParseResult(start, end, True) if start < at and len(labels) >= 2 else None


def ip_address(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    parts, end = _groups(text, at, DIGITS, ".", most=4)
    octets = [part.lstrip("0") or "0" for part in parts]
    is_valid = len(parts) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )
    return ParseResult(at, end, is_valid)


def card(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse and Luhn-check a 16-19 digit card number, optionally grouped by spaces or hyphens."""
    groups, end = _groups(text, at, DIGITS, _GROUP_SEPARATORS)
    return ParseResult(at, end, _is_valid_card("".join(groups)))


def card_among_numbers(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse a card number without separators, ignoring any neighbouring numbers."""
    end = _scan_forward(text, at, DIGITS)
    return ParseResult(
        at, end, _has_word_boundaries(text, at, end) and _is_valid_card(text[at:end])
    )


def phone(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    """Parse 8-15 digits after the anchor, allowing spaces, parentheses, dots and hyphens."""
    if text[after : after + 1] not in DIGITS:
        return None
    number = text[after : _scan_forward(text, after, _PHONE_CHARS)].rstrip(" ().-")
    return ParseResult(
        at, after + len(number), 8 <= sum(map(str.isdigit, number)) <= 15
    )


def url_credentials(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    """Parse ``user:password`` between a URL scheme and the ``@`` before the host."""
    end = _scan_forward(text, after, _USER_INFO_CHARS)
    has_password = bool(text[after:end].partition(":")[2])
    return (
        ParseResult(after, end, True)
        if has_password and text.startswith("@", end)
        else None
    )


def ipv6_address(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse a well-formed IPv6 address of at least three groups around the anchor."""
    start = _scan_backward(text, at, _IPV6_CHARS - {"."}, floor)
    address = text[start : _scan_forward(text, at, _IPV6_CHARS)].rstrip(".")
    end = start + len(address)
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return ParseResult(start, end, False)
    num_groups = sum(map(bool, address.split(":")))
    return ParseResult(
        start, end, num_groups >= 3 and _has_word_boundaries(text, start, end)
    )


def iban(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    """Parse the longest run of groups after a keyword with a valid IBAN format and checksum."""
    if (start := _find_value_start(text, at, after)) is None:
        return None
    groups, _ = _groups(text, start, _IBAN_CHARS, " ", most=9)
    while groups and not _is_valid_iban("".join(groups)):
        groups.pop()
    return ParseResult(start, start + len(" ".join(groups)), bool(groups))


def account_number(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    """Parse an 8-17 digit account number, optionally grouped, after a keyword."""
    if (start := _find_value_start(text, at, after)) is None:
        return None
    groups, end = _groups(text, start, DIGITS, _GROUP_SEPARATORS)
    return ParseResult(
        start,
        end,
        8 <= len("".join(groups)) <= 17 and _has_word_boundaries(text, start, end),
    )


def social_security_number(
    text: str, at: int, after: int, floor: int
) -> ParseResult | None:
    """Parse a nine-digit SSN after a keyword and validate its area, group and serial number."""
    if (start := _find_value_start(text, at, after)) is None:
        return None
    groups, end = _groups(text, start, DIGITS, _GROUP_SEPARATORS, most=3)
    digits = "".join(groups)
    area = digits[:3]
    group = digits[3:5]
    serial = digits[5:]
    is_issuable = (
        "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    )
    return ParseResult(start, end, len(digits) == 9 and is_issuable)


def secret(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    """Parse a secret assigned to a keyword: 8 or more characters, including letters and digits."""
    start = _find_value_start(text, at, after)
    if start is None or not {":", "="} & set(text[after:start]):
        return None
    value = text[start : _scan_forward(text, start, _SECRET_CHARS)].rstrip(".")
    has_digit_and_letter = not DIGITS.isdisjoint(value) and not _LETTERS.isdisjoint(
        value
    )
    return ParseResult(
        start, start + len(value), len(value) >= 8 and has_digit_and_letter
    )


def street_address(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    """Parse a house number and one to three capitalised words before a suffix such as Street."""
    end = at
    for num_words in range(4):
        start = _scan_backward(text, end, _STREET_NAME_CHARS, floor)
        word = text[start:end]
        if num_words and word.isdigit() and len(word) <= 5:
            return ParseResult(start, after, _has_word_boundaries(text, start, after))
        if not word[:1].isupper() or start <= floor or text[start - 1] != " ":
            return None
        end = start - 1
    return None


def _scan_forward(text: str, position: int, allowed: frozenset[str]) -> int:
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _scan_backward(
    text: str, position: int, allowed: frozenset[str], floor: int
) -> int:
    while position > floor and text[position - 1] in allowed:
        position -= 1
    return position


def _groups(
    text: str,
    start: int,
    allowed: frozenset[str],
    separators: str | frozenset[str],
    most: int = 0,
) -> tuple[list[str], int]:
    """Return runs of ``allowed`` characters split by single separators, and their end offset."""
    groups, end = [], start
    while (stop := _scan_forward(text, start, allowed)) > start:
        groups.append(text[start:stop])
        start, end = stop + 1, stop
        if len(groups) == most or stop == len(text) or text[stop] not in separators:
            break
    return groups, end


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return (
        not (start and text[start - 1].isalnum()) and not text[end : end + 1].isalnum()
    )


def _find_value_start(text: str, at: int, after: int) -> int | None:
    """Return the offset of a keyword's value, or ``None`` if the keyword is not a whole word."""
    return (
        _scan_forward(text, after, _KEYWORD_SEPARATORS)
        if _has_word_boundaries(text, at, after)
        else None
    )


def _is_valid_card(digits: str) -> bool:
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid_iban(code: str) -> bool:
    if not (15 <= len(code) <= 34 and code[:2].isalpha() and code[2:4].isdigit()):
        return False
    return (
        int("".join(str(int(character, 36)) for character in code[4:] + code[:4])) % 97
        == 1
    )
