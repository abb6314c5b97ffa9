"""Extract format and context features from candidate spans for the PII classifier."""

import math
import re
from collections import Counter
from collections.abc import Sequence

import numpy as np

from flatledger.llm.pii_patterns import KINDS, Span, iban_remainder, is_ip, passes_luhn

# Keywords that precede each PII kind in English, French, German and Spanish, then those that precede non-PII codes.
CONTEXT_KEYWORDS = {
    "email": "contact correo courriel email kontakt mail write".split(),
    "ip": "address adresse client host ip server".split(),
    "card": "amex card carte credit karte mastercard tarjeta visa".split(),
    "phone": "call cell fax handy mobile phone tel telefon telephone teléfono téléphone".split(),
    "iban": "account bank compte cuenta iban konto".split(),
    "ssn": "security social ssn".split(),
    "secret": "apikey bearer clave contraseña key passe passwd password passwort pwd secret token".split(),
}
NON_PII_KEYWORDS = (
    "build checksum commit date doi eur id invoice isbn item order page price ref section serial sha sku ticket "
    "total tracking usd version year"
).split()
# Access key prefixes of some widely used services.
KEY_PREFIXES = ("AIza", "AKIA", "ASIA", "eyJ", "ghp_", "sk-", "sk_live_", "xoxb-")

_CONTEXT_CHARS = 32
_DIGIT_GROUPS = re.compile(r"[0-9]+")
_WORDS = re.compile(r"[^\W\d_]+")
_DATE = re.compile(
    r"(?:19|20)\d\d([./-])[01]?\d\1[0-3]?\d\b|[0-3]?\d([./-])[0-3]?\d\2(?:19|20)\d\d\b"
)
_NUMBER_BEFORE = re.compile(r"[+0-9][ ().\-/]{0,2}\Z")
_NUMBER_AFTER = re.compile(r"[ ().\-/]{0,2}[0-9]")


def span_features(candidates: Sequence[tuple[str, Span]]) -> np.ndarray:
    """Return the feature matrix for (text, span) pairs, with one row per feature and one column per span."""
    rows = [
        _format(text[start:end], kind) + _context_features(text, start, end, kind)
        for text, (start, end, kind) in candidates
    ]
    return np.array(rows, np.float32).T


def _format(value: str, kind: str) -> list[float]:
    digit_groups = _DIGIT_GROUPS.findall(value)
    size = len(value)
    digits = "".join(digit_groups)
    compact = value.replace(" ", "")
    group_lengths = list(map(len, digit_groups)) or [0]
    is_valid_iban = kind == "iban" and iban_remainder(compact) == 1
    return [
        *(kind == other for other in KINDS),
        is_valid_iban
        or (kind == "card" and passes_luhn(digits))
        or (kind == "ip" and is_ip(value)),
        size,
        len(digits),
        len(digit_groups),
        group_lengths[0],
        group_lengths[len(group_lengths) // 2],
        group_lengths[-1],
        max(group_lengths),
        min(group_lengths),
        int(digits[:1] or -1),
        *(value.count(separator) for separator in " -./:(_"),
        value.startswith("+"),
        value.count("(") != value.count(")"),
        value.startswith(KEY_PREFIXES),
        "@" in value or "at]" in value or "at)" in value,
        "dot" in value,
        bool(_DATE.match(value)),
        len(digits) / size,
        sum(map(str.isupper, value)) / size,
        sum(map(str.islower, value)) / size,
        -sum(
            count / size * math.log2(count / size) for count in Counter(value).values()
        ),
    ]


def _context_features(text: str, start: int, end: int, kind: str) -> list[float]:
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[end : end + _CONTEXT_CHARS]
    preceding_words = _WORDS.findall(before.lower())[::-1][:3]

    def keyword_distance(keywords: Sequence[str]) -> int:
        return next(
            (index for index, word in enumerate(preceding_words) if word in keywords), 3
        )

    return [
        keyword_distance(CONTEXT_KEYWORDS[kind]),
        keyword_distance(NON_PII_KEYWORDS),
        before[-1:].isalnum(),
        after[:1].isalnum(),
        before[-1:] in ("#", "$", "-", ".", "/"),
        after[:1] in ("%", "-", "/", "=", "@"),
        before.rstrip("\"' ")[-1:] in ("=", ":"),
        bool(_NUMBER_BEFORE.search(before[-3:])),
        bool(_NUMBER_AFTER.match(after)),
    ]


NUM_FEATURES = len(_format("0", "phone")) + len(_context_features("0", 0, 1, "phone"))
