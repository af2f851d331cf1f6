"""High-confidence PII detection with regular expressions. Every search runs in time linear in the text length."""

import re
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

_ADDRESS = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_EMAIL = re.compile(_ADDRESS)
_EMAIL_AT_RUN_START = re.compile(r"(?<![A-Za-z0-9._%+-])" + _ADDRESS)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")


def find_patterns(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, exclusive end) for each kind's leftmost non-overlapping matches that pass validation."""
    return [
        *(("email", *match.span()) for match in _find_emails(text)),
        *(
            ("ip", *match.span())
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        *(
            ("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_card(extract_digits(match[0]))
        ),
        *(
            ("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 9 <= len(extract_digits(match[0])) <= 15
        ),
    ]


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return _NOT_DIGIT.sub("", text)


def luhn_sum(digits: str) -> int:
    """Compute the Luhn sum, doubling every second digit from the right. A valid sum is divisible by 10."""
    return sum(map(int, digits[::-2])) + sum(
        sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]
    )


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches, trying only the start of each local-part run and the end of the previous match.

    If a run of local-part characters does not match from its start, it cannot match from a later position. The end
    of the previous match is tried separately because it may fall inside a run.
    """
    match = "@" in text and _EMAIL_AT_RUN_START.search(text)
    while match:
        yield match
        match = _EMAIL.match(text, match.end()) or _EMAIL_AT_RUN_START.search(
            text, match.end()
        )


def _is_octet(digits: str) -> bool:
    return int(digits.lstrip("0")[:4] or 0) <= 255


def _is_card(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
