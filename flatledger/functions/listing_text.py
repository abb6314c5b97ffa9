"""Parse typed values from a listing's free-text fields. Unparseable input yields null instead of an error."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    contains,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_like,
    regexp_replace,
    substring_index,
    translate,
    when,
)

from flatledger import schemas

ColumnOrName = Column | str

# Keywords and patterns for the text of the site's listing cards. \d and \s are ASCII only.
APARTMENT_WORD = "апартаменты"
STUDIO_WORD = "студия"
AREA_PATTERN = r"([\d\s]+[.,]?\d*)\s*м²"
ROOMS_PATTERN = r"^(\d+)"
FLOORS_PATTERN = r"(\d+)/(\d+)\s*(?:этаж|эт\.)"
OKRUG_PATTERN = r"([А-Яа-я]+АО)"
DISTRICT_PATTERN = r"(р-н\s?[^,]+)"
DISTRICT_PREFIX = r"^р-н\s*"
STATION_PATTERN = r"^(.*?)\d+\s+минут"
MINUTES_PATTERN = r"(\d+)\s+минут"
WALK_WORD = "пешком"
TRANSPORT_WORD = "транс"
AD_NUMBER_PATTERN = r"/([0-9]{7,15})"
# Everything but а-я, А-Я and 0-9. The letters are contiguous in Unicode, so they form one range.
ADDRESS_NOISE = r"[^А-я0-9]+"

_CYRILLIC_UPPERCASE = "".join(
    chr(code_point) for code_point in range(ord("А"), ord("Я") + 1)
)


def _extract_group(
    text: ColumnOrName, pattern: str, group_index: int = 1, run: str | None = None
) -> Column:
    """Extract a capture group of the first match, or null if empty or missing. A dot matches all but a line feed.

    If the pattern starts with a repeated character class, pass it as `run` to anchor the match at the start
    of the run. Otherwise Java's regex engine retries at every character, which takes hours on long whitespace runs.
    """
    prefix = f"(?d)(?<!{run})" if run else "(?d)"
    return nullif(regexp_extract(text, prefix + pattern, group_index), lit(""))


def _contains_ignore_case(text: ColumnOrName, word: str) -> Column:
    return coalesce(regexp_like(text, lit(f"(?iu){word}")), lit(False))


def digits(text: ColumnOrName) -> Column:
    """Return all ASCII digits in the text, in order, or '' if there are none."""
    return regexp_replace(text, "[^0-9]", "")


def is_apartament(title: ColumnOrName) -> Column:
    """Check whether the title describes a property that is legally non-residential."""
    return _contains_ignore_case(title, APARTMENT_WORD)


def is_studio(title: ColumnOrName) -> Column:
    return _contains_ignore_case(title, STUDIO_WORD)


def area_text(title: ColumnOrName) -> Column:
    """Extract the number before 'м²', removing whitespace and replacing a decimal comma with a dot."""
    return translate(
        _extract_group(title, AREA_PATTERN, run=r"[\d\s]"), f",{string.whitespace}", "."
    )


def area(title: ColumnOrName) -> Column:
    """Parse the area in square metres, rounded half up to two decimal places."""
    return area_text(title).try_cast(schemas.AREA_TYPE)


def rooms_text(title: ColumnOrName) -> Column:
    return when(is_studio(title), "0").otherwise(_extract_group(title, ROOMS_PATTERN))


def rooms_count(title: ColumnOrName) -> Column:
    """Parse the room count: 0 for a studio, otherwise the title's leading number."""
    return rooms_text(title).try_cast("int")


def floor_text(title: ColumnOrName) -> Column:
    return _extract_group(title, FLOORS_PATTERN, 1, run=r"\d")


def total_floors_text(title: ColumnOrName) -> Column:
    return _extract_group(title, FLOORS_PATTERN, 2, run=r"\d")


def minutes_text(metro: ColumnOrName) -> Column:
    return _extract_group(metro, MINUTES_PATTERN, run=r"\d")


def price(text: ColumnOrName) -> Column:
    """Parse the price by concatenating all digits in the text."""
    return digits(text).try_cast("bigint")


def strip_query_string(url: ColumnOrName) -> Column:
    """Remove the URL's query string, which changes between crawls."""
    return substring_index(url, "?", 1)


def extract_ad_id(url: ColumnOrName) -> Column:
    """Extract the ad id: the first sequence of 7 to 15 digits after a slash."""
    return _extract_group(url, AD_NUMBER_PATTERN).cast("bigint")


def normalise_address(address: ColumnOrName) -> Column:
    """Reduce the address to lowercase Cyrillic letters and digits, so matching ignores punctuation and case."""
    # `translate` also drops common punctuation, which leaves less work for the slower regex.
    return regexp_replace(
        translate(address, f"{_CYRILLIC_UPPERCASE} ,.-", _CYRILLIC_UPPERCASE.lower()),
        ADDRESS_NOISE,
        "",
    )


def flat_hash(
    address: ColumnOrName = "address",
    floor: ColumnOrName = "floor",
    total_floors: ColumnOrName = "total_floors",
    rooms: ColumnOrName = "rooms_count",
) -> Column:
    """Compute the flat's business key from its address, floors and room count, which are stable across ads."""
    return md5(concat_ws("|", normalise_address(address), floor, total_floors, rooms))


def parse_title_fields(title: ColumnOrName = "title") -> dict[str, Column]:
    """Parse a title such as '3-комн. квартира, 67,4 м², 3/5 этаж' into expressions keyed by column name."""
    return {
        "is_apartament": is_apartament(title),
        "is_studio": is_studio(title),
        "area": area(title),
        "rooms_count": rooms_count(title),
        "floor": floor_text(title).try_cast("int"),
        "total_floors": total_floors_text(title).try_cast("int"),
    }


def parse_address_fields(address: ColumnOrName = "address") -> dict[str, Column]:
    """Parse city, okrug and district. Outer okrugs have no stable districts, so the okrug is used as the district."""
    okrug = _extract_group(address, OKRUG_PATTERN, run="[А-я]")
    is_outer = coalesce(okrug.isin(*schemas.OUTER_OKRUGS), lit(False))
    parsed_district = regexp_replace(
        _extract_group(address, DISTRICT_PATTERN), DISTRICT_PREFIX, ""
    )
    return {
        "city": substring_index(address, ",", 1),
        "okrug": okrug,
        "district": when(is_outer, okrug).otherwise(parsed_district),
        "is_new_moscow": is_outer,
    }


def parse_metro_fields(metro: ColumnOrName = "metro") -> dict[str, Column]:
    """Station, minutes and way of travel, which the card runs together as in 'Парковая7 минут пешком'."""
    is_walk, is_transport = (
        contains(metro, lit(word)) for word in (WALK_WORD, TRANSPORT_WORD)
    )
    return {
        "metro_name": _extract_group(metro, STATION_PATTERN),
        "metro_min": minutes_text(metro).try_cast("int"),
        "metro_type": when(is_walk, "walk").when(is_transport, "transport"),
    }
