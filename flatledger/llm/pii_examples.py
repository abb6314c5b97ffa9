"""Generate synthetic training data for the span classifier when no labeled data is available.

Fake PII and hard negatives are inserted among words from the corpus, with and without preceding
context keywords. All values are random; none belongs to a real person or account.
"""

import string
from collections.abc import Iterator, Sequence
from random import Random
from textwrap import wrap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from flatledger.llm.batches import rows_to_batches, batches_to_rows
from flatledger.llm.frames import text_or_empty
from flatledger.llm.pii_features import CONTEXT_KEYWORDS, NON_PII_KEYWORDS, KEY_PREFIXES
from flatledger.llm.pii_patterns import KINDS, Span, iban_remainder, passes_luhn

ANNOTATED_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
        ),
    }
)

# In a template, each of these placeholders expands to one random character, and '~' to a word.
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": "23456789",
    "^": string.ascii_uppercase + "234567",
    "&": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "~.~@~.com",
        "~## @ ~.org",
        "~ [at] ~ [dot] com",
        "~(at)~.net",
        "~ at ~ dot org",
        "~[at]~[dot]de",
    ],
    "ip": [
        "%#.1##.%#.1##",
        "1##.%#.#.%#",
        "2&&&:&&&:&&&&::&&&",
        "2&&&:&&&&:&&&&:&&:&&&&:&&&&:&&&:&&&&",
    ],
    "phone": [
        *(
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "1-%##-%##-####",
            "+1 (%##) %##-####",
            "+%#%########",
        ),
        *(
            "+%# %# #### ####",
            "0% ## ## ## ##",
            "0%## #######",
            "0%# #### ####",
            "0%##/######",
            "+%# %## ### ###",
        ),
    ],
    "ssn": ["%##-##-####"],
    "secret": [
        prefix + ("^" * 16 if prefix.isupper() else "*" * 32) for prefix in KEY_PREFIXES
    ],
}
# These formats count as PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "phone": ["%#########", "%## %## ####", "%##-####", "%## ### ###"],
    "ssn": ["%########", "%## ## ####"],
    "secret": [
        "&" * 18,
        "&" * 32,
        "&" * 40,
        "&" * 64,
        "*" * 10,
        "*" * 24,
        "~####",
        "~_~##",
    ],
}
_NON_PII_TEMPLATES = [
    *(
        "20##-0%-1#",
        "1#.0%.20##",
        "0%/2#/19##",
        "20##-1#-0% 1#:3#",
        "1#:4#:2#",
        "19##-20##",
        "%##-%###",
        "%####-####",
    ),
    *(
        "% ### ###",
        "%#.###.###",
        "%###.####",
        "%#.######",
        "%# %## %# %### %#",
        "%### %### %### %###",
    ),
    *(
        "%.#.%###.%##",
        "%.##.#",
        "978-#-###-#####-#",
        "1#########",
        "1############",
        "%" + "#" * 15,
        "%" + "#" * 18,
    ),
    *(
        "&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&",
        "https://~.com/~/~-~",
        "~_~_~_~",
        "~-~-~-~-20##",
        "/~/~/~/~#",
    ),
    *(
        "~ at ~.com",
        "~: ~~",
        "~=~~",
        "~@#.#.#",
        "XK%#^^^^########",
        "~::~",
        "% % %# %# % %#",
    ),
]


def generate_synthetic_examples(
    docs: DataFrame, count: int = 6000, context_documents: int = 200
) -> DataFrame:
    """Deterministically generate `count` short texts with their labeled PII `spans`.

    Filler words are the distinct alphabetic words in a deterministic sample of `context_documents` documents.
    """
    sample = (
        docs.select(text_or_empty().alias("text"))
        .orderBy(xxhash64("text"))
        .limit(context_documents)
    )
    tokens = sample.selectExpr(r"explode(split(text, '\\s+')) AS word").where(
        r"word RLIKE '^\\p{L}{1,24}$'"
    )
    words = [
        word
        for (word,) in tokens.distinct()
        .orderBy(xxhash64("word"))
        .limit(10_000)
        .collect()
    ] or ["text"]

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            (
                generate_synthetic_text(Random(seed), words)
                for (seed,) in batches_to_rows(batches)
            ),
            ANNOTATED_SCHEMA,
        )

    return docs.sparkSession.range(count).mapInArrow(
        generate, from_arrow_schema(ANNOTATED_SCHEMA)
    )


def generate_synthetic_text(
    rng: Random, words: Sequence[str]
) -> tuple[str, list[Span]]:
    text, spans = "", []
    for _ in range(3):
        text += "".join(
            f"{word} "
            for word in rng.choices(words, k=rng.choice([0, 1, 3, 4, 5, 6, 7, 8]))
        )
        kind, keywords, value = _item(rng, words)
        prefix, suffix = "", ""
        if keywords:
            keyword = rng.choice([str.lower, str.lower, str.title, str.upper])(
                rng.choice(keywords)
            )
            separators = (
                [": ", "=", ' = "', ": '"]
                if kind == "secret"
                else [" ", " ", ": ", "=", ' = "', " is "]
            )
            prefix = keyword + rng.choice(separators)
            suffix = prefix[-1] if prefix[-1] in "\"'" else ""
        if kind:
            spans.append((len(text + prefix), len(text + prefix + value), kind))
        text += (
            prefix
            + value
            + suffix
            + rng.choice([" ", " ", " ", ", ", "\n"] + [". "] * (kind != "secret"))
        )
    return text + rng.choice(words), spans


def _item(rng: Random, words: Sequence[str]) -> tuple[str | None, Sequence[str], str]:
    """Generate a random (PII kind, candidate context keywords, value) tuple. The kind is None for non-PII values."""

    def fill_template(template: str) -> str:
        placeholders = _PLACEHOLDER_CHARSETS | {"~": words}
        return "".join(rng.choice(placeholders.get(char, char)) for char in template)

    kind = rng.choice(KINDS)
    draw = rng.random()
    has_keyword = rng.random() < 0.4
    if draw < 0.03:
        return None, [], fill_template("~~~").upper()
    if draw < 0.35:
        return (
            None,
            NON_PII_KEYWORDS * has_keyword,
            _invalidate_luhn(fill_template(rng.choice(_NON_PII_TEMPLATES))),
        )
    if draw < 0.65 and kind in _AMBIGUOUS_TEMPLATES:
        value = fill_template(rng.choice(_AMBIGUOUS_TEMPLATES[kind]))
        return (
            (kind, CONTEXT_KEYWORDS[kind], value)
            if rng.random() < 0.5
            else (None, NON_PII_KEYWORDS * has_keyword, value)
        )
    if kind == "card":
        body = fill_template(
            rng.choice(
                ["4" + "#" * 14, "5" + "#" * 14, "37" + "#" * 12, "6011" + "#" * 11]
            )
        )
        number = next(
            body + digit for digit in string.digits if passes_luhn(body + digit)
        )
        return (
            kind,
            CONTEXT_KEYWORDS[kind] * has_keyword,
            rng.choice(["", " ", "-", "."]).join(wrap(number, 4)),
        )
    if kind == "iban":
        country, body = rng.choice(["DE", "ES", "FR", "GB", "NL"]), fill_template(
            "#" * rng.choice([14, 18, 20, 23])
        )
        number = f"{country}{98 - iban_remainder(f'{country}00{body}'):02d}{body}"
        return (
            kind,
            CONTEXT_KEYWORDS[kind] * has_keyword,
            rng.choice(["", " "]).join(wrap(number, 4)),
        )
    return (
        kind,
        CONTEXT_KEYWORDS[kind] * has_keyword,
        fill_template(rng.choice(_UNAMBIGUOUS_TEMPLATES[kind])),
    )


def _invalidate_luhn(value: str) -> str:
    """Change the last digit of a non-PII value if it happens to be a Luhn-valid card number."""
    digits = value.replace(" ", "")
    is_card = len(digits) >= 12 and digits.isdecimal() and passes_luhn(digits)
    return value[:-1] + str((int(value[-1]) + 1) % 10) if is_card else value
