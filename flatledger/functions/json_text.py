"""Strict parsing of lines that must contain exactly one JSON object.

Spark's JSON reader is too permissive for validating raw files: it reads 5 and "5" as the same string
and ignores anything after the first value. Two small rewrites of the line make parsing strict without
leaving the JVM. Every string is prefixed with a tag, so a value's first character identifies its type.
An untagged end sentinel is also appended, which the input cannot forge and which the parser reaches
only if the line is exactly one value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, from_json, lit, regexp_replace

_TAG = "s"
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_ENVELOPE_SCHEMA = "items ARRAY<MAP<STRING, STRING>>, damaged STRING"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_envelope(line: Column | str) -> Column:
    """Parse the line into an envelope struct. Store it in its own column and pass that to `parse_json_object`."""
    tagged = regexp_replace(line, _STRING_PATTERN, f'"{_TAG}$1')
    return from_json(
        concat(lit('{"items":['), tagged, lit(',{"end":null}]}')),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )


def json_object(envelope_col: str) -> Column:
    """Return the line's top-level members, or null unless the line is exactly one valid JSON object."""
    is_valid = f"{envelope_col}.damaged IS NULL AND map_contains_key(get({envelope_col}.items, 1), 'end')"
    return expr(f"CASE WHEN {is_valid} THEN get({envelope_col}.items, 0) END")


def member_names(members: str) -> Column:
    return expr(f"transform(map_keys({members}), tagged -> substr(tagged, 2))")


def member_type(members: str, name_col: str) -> Column:
    """Return the JSON type of the member whose name is in the column `name_col`, or 'absent'."""
    key = f"concat('{_TAG}', {name_col})"
    return expr(
        f"""CASE WHEN NOT map_contains_key({members}, {key}) THEN 'absent'
                 ELSE decode(left({members}[{key}], 1), NULL, 'null', '{_TAG}', 'string', 't', 'boolean',
                             'f', 'boolean', '[', 'array', '{{', 'object', 'number') END"""
    )


def is_set(members: str, key: str) -> Column:
    """Check whether the member is present and not null."""
    return expr(f"{members}['{_TAG}{key}'] IS NOT NULL")


def string_member(members: str, key: str) -> Column:
    """Return the member's decoded text, or null if it is not a JSON string."""
    value = f"{members}['{_TAG}{key}']"
    return expr(f"CASE WHEN startswith({value}, '{_TAG}') THEN substr({value}, 2) END")


def integer_member(members: str, key: str) -> Column:
    """Return the member's value, or null if it is not a JSON integer that fits in 64 bits."""
    return expr(f"try_cast({members}['{_TAG}{key}'] AS BIGINT)")
