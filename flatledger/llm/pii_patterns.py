"""Detect PII spans with strict validated patterns, and generate a broader set of candidates with loose patterns.

A span is a (start, end, kind) tuple with offsets in code points. All searches run in time linear in the text length.
"""

import re
import string
from collections.abc import Iterator

Span = tuple[int, int, str]

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "secret")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT = re.compile(r"[0-9]")
# Prefilter for _LOOSE_EMAIL: every spelling of the at sign it accepts contains one of these substrings.
_MAIL_HINTS = ("@", "at]", "at)", " at ")
_LOOSE_EMAIL = re.compile(
    r"(?<![\w.%+-])[\w.%+-]++(?: ?@ ?| ?[\[(]at[\])] ?| at )[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]++)++"
)
_NUMBERS = re.compile(r"[+(0-9](?:[ ().\-/]{0,2}+[0-9])++")
_CHUNK = re.compile(r"[+(]*[0-9](?:[^ ]*[0-9])?")
_MAX_CHUNKS = 6
_DIGIT_COUNTS_BY_KIND = {
    "ip": range(4, 13),
    "card": range(12, 20),
    "phone": range(7, 16),
    "ssn": range(9, 10),
}
_IPV6 = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])")
_IBAN = re.compile(
    r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)
_LONG_TOKEN = re.compile(r"(?<![\w+/-])[A-Za-z0-9_+/-]{16,}+(?:==?(?!\w))?")
_ASSIGNED_VALUE = re.compile(r"""[=:] ?["']?([^\s"',;]{6,})""")


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost valid matches of each base kind. Substrings of an invalid match are not retried."""
    spans = list(_find_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                (*match.span(), kind)
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def candidate_spans(text: str) -> list[Span]:
    """Return all candidate PII spans. Candidates may overlap, and the same range may appear under several kinds."""
    spans = {
        (*match.span(), "secret")
        for match in _LONG_TOKEN.finditer(text)
        if not _is_word(match[0])
    }
    if "=" in text or ":" in text:
        spans.update(
            (*match.span(1), "secret") for match in _ASSIGNED_VALUE.finditer(text)
        )
        spans.update((*match.span(), "ip") for match in _IPV6.finditer(text))
    if any(hint in text for hint in _MAIL_HINTS):
        spans.update((*match.span(), "email") for match in _LOOSE_EMAIL.finditer(text))
    if _DIGIT.search(text):
        spans.update((*match.span(), "iban") for match in _IBAN.finditer(text))
        spans.update(_find_numeric_candidates(text))
    return sorted(spans)


def extract_digits(value: str) -> str:
    return "".join(_DIGIT.findall(value))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 remainder of an ASCII alphanumeric IBAN, which is 1 if its check digits are valid."""
    return int("".join(str(int(char, 36)) for char in value[4:] + value[:4])) % 97


def is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or octet[:1] for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and octet.isdecimal() and int(octet) <= 255 for octet in octets
    )


def _is_card(value: str) -> bool:
    return 12 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def _is_word(value: str) -> bool:
    return value.isalpha() and value[1:].islower()


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning left from each domain. Equivalent to a full regex search, without trying every word."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end(), "email"
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def _find_numeric_candidates(text: str) -> Iterator[Span]:
    """Yield candidates from every short run of adjacent chunks, since spaces can fall within or between numbers."""
    for run in _NUMBERS.finditer(text):
        chunks = [
            (*chunk.span(), len(extract_digits(chunk[0])))
            for chunk in _CHUNK.finditer(text, *run.span())
        ]
        for i, (start, _, _) in enumerate(chunks):
            n_digits = 0
            for _, end, n_chunk_digits in chunks[i : i + _MAX_CHUNKS]:
                n_digits += n_chunk_digits
                for kind, valid_counts in _DIGIT_COUNTS_BY_KIND.items():
                    if n_digits in valid_counts and (
                        kind != "ip" or text.count(".", start, end) == 3
                    ):
                        yield start, end, kind
