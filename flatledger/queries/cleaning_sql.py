"""DuckDB reference SQL for the cleaning queries."""

from flatledger import schemas

# Patterns for the site's listing cards. Duplicated rather than imported, so a parser regex bug shows up as a mismatch.
_AREA_PATTERN = r"([\d\s]+[.,]?\d*)\s*м²"
_ROOMS_PATTERN = r"^(\d+)"
_FLOORS_PATTERN = r"(\d+)/(\d+)\s*(?:этаж|эт\.)"
_OKRUG_PATTERN = r"([А-Яа-я]+АО)"
_DISTRICT_PATTERN = r"(р-н\s?[^,]+)"
_STATION_PATTERN = r"^(.*?)\d+\s+минут"
_MINUTES_PATTERN = r"(\d+)\s+минут"
_AD_ID_PATTERN = r"/([0-9]{7,15})"


def _regexp_extract_or_null(column: str, pattern: str, group: int = 1) -> str:
    return f"CASE WHEN regexp_matches({column}, '{pattern}') THEN regexp_extract({column}, '{pattern}', {group}) END"


_EXTRACTED_FIELDS = rf"""
SELECT * RENAME (link AS raw_link, price AS price_text),
       coalesce(contains(lower(title), 'апартаменты'), false) AS is_apartament,
       coalesce(contains(lower(title), 'студия'), false) AS is_studio,
       array_to_string(regexp_extract_all(price, '\d'), '') AS price_digits,
       translate({_regexp_extract_or_null("title", _AREA_PATTERN)}, E', \t\n\r\f', '.') AS area_digits,
       IF(is_studio, '0', {_regexp_extract_or_null("title", _ROOMS_PATTERN)}) AS rooms_digits,
       {_regexp_extract_or_null("title", _FLOORS_PATTERN, 1)} AS floor_digits,
       {_regexp_extract_or_null("title", _FLOORS_PATTERN, 2)} AS top_digits,
       {_regexp_extract_or_null("metro", _MINUTES_PATTERN)} AS minute_digits
FROM raw_listings"""

TYPED_LISTINGS = rf"""
SELECT *,
       string_split(raw_link, '?')[1] AS link,
       try_cast(price_digits AS BIGINT) AS price,
       IF(regexp_matches(area_digits, '\d'), try_cast(area_digits AS DECIMAL(10, 2)), NULL) AS area,
       try_cast(rooms_digits AS INT) AS rooms_count,
       try_cast(floor_digits AS INT) AS floor,
       try_cast(top_digits AS INT) AS total_floors,
       try_cast(minute_digits AS INT) AS metro_min,
       IF(area > 0, price::DOUBLE / area::DOUBLE, NULL) AS price_per_meter,
       IF(area > 0, price <= 500 * (area * 100)::HUGEINT, NULL) AS is_fake,
       string_split(address, ',')[1] AS city,
       {_regexp_extract_or_null("address", _OKRUG_PATTERN)} AS okrug,
       coalesce(okrug IN {schemas.OUTER_OKRUGS}, false) AS is_new_moscow,
       IF(is_new_moscow, okrug, ltrim(({_regexp_extract_or_null("address", _DISTRICT_PATTERN)})[4:], E' \t\n\r\f')) AS district,
       nullif({_regexp_extract_or_null("metro", _STATION_PATTERN)}, '') AS metro_name,
       IF(contains(metro, 'пешком'), 'walk', IF(contains(metro, 'транс'), 'transport', NULL))
           AS metro_type,
       lower(array_to_string(regexp_split_to_array(address, '[^а-яА-Я0-9]+'), '')) AS norm_address,
       md5(concat(norm_address, '|' || floor, '|' || total_floors, '|' || rooms_count)) AS flat_hash
FROM ({_EXTRACTED_FIELDS})"""

_VALIDATED_LISTINGS = f"""
SELECT *,
       CASE WHEN area IS NULL THEN 'no_area' WHEN price IS NULL THEN 'no_price' WHEN okrug IS NULL THEN 'no_okrug'
            WHEN rooms_count IS NULL THEN 'no_rooms' WHEN floor IS NULL OR total_floors IS NULL THEN 'no_floor'
            WHEN district IS NULL THEN 'no_district' WHEN is_fake IS NOT FALSE THEN 'fake' END AS fault
FROM ({TYPED_LISTINGS})"""

_CLEANING_OUTCOMES = f"""
SELECT *, coalesce(fault, IF(row_number() OVER rivals = 1, 'kept', 'duplicate')) AS outcome
FROM ({_VALIDATED_LISTINGS})
WINDOW rivals AS (PARTITION BY snapshot_date, flat_hash, fault
                  ORDER BY parsed_at DESC, id DESC NULLS LAST, price, raw_link, title, address, metro, description)"""

CLEANED_SNAPSHOTS = f"SELECT {', '.join(schemas.SILVER.names)} FROM ({_CLEANING_OUTCOMES}) WHERE outcome = 'kept'"

TITLE_FIELDS = f"""
SELECT snapshot_date, id, title, is_apartament, is_studio, area, rooms_count, floor, total_floors
FROM ({TYPED_LISTINGS})"""

PRICE_FIELDS = f"SELECT snapshot_date, id, price_text, price, area, price_per_meter, is_fake FROM ({TYPED_LISTINGS})"

ADDRESS_FIELDS = f"SELECT snapshot_date, id, address, city, okrug, district, is_new_moscow FROM ({TYPED_LISTINGS})"

METRO_FIELDS = f"SELECT snapshot_date, id, metro, metro_name, metro_min, metro_type FROM ({TYPED_LISTINGS})"

FLAT_KEYS = f"""
SELECT snapshot_date, id, link, ({_regexp_extract_or_null("raw_link", _AD_ID_PATTERN)})::BIGINT AS link_id,
       norm_address, flat_hash
FROM ({TYPED_LISTINGS})"""

REJECT_SUMMARY = f"""
SELECT snapshot_date, outcome, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS percent
FROM ({_CLEANING_OUTCOMES})
GROUP BY snapshot_date, outcome"""

DUPLICATE_GROUPS = f"""
SELECT snapshot_date, flat_hash, count(*) AS row_count, count(DISTINCT id) AS ads, count(DISTINCT address) AS spellings,
       min(price) AS min_price, max(price) AS max_price, min(area) AS min_area, max(area) AS max_area,
       max(id) FILTER (outcome = 'kept') AS kept_id, max(price) FILTER (outcome = 'kept') AS kept_price
FROM ({_CLEANING_OUTCOMES})
WHERE fault IS NULL
GROUP BY ALL
HAVING count(*) > 1"""

CAST_FAILURES = f"""
WITH typed AS ({TYPED_LISTINGS})
SELECT snapshot_date, id, raw_link AS link, field, source_text
FROM typed, LATERAL (VALUES
    ('price', price_text, price_text IS NOT NULL AND price IS NULL),
    ('area', title, area_digits IS NOT NULL AND area IS NULL),
    ('rooms_count', title, rooms_digits IS NOT NULL AND rooms_count IS NULL),
    ('floor', title, floor_digits IS NOT NULL AND floor IS NULL),
    ('total_floors', title, top_digits IS NOT NULL AND total_floors IS NULL),
    ('metro_min', metro, minute_digits IS NOT NULL AND metro_min IS NULL)
) AS checks (field, source_text, failed)
WHERE failed"""

_VALID_LISTINGS = f"SELECT * FROM ({_VALIDATED_LISTINGS}) WHERE fault IS NULL"
_NORMALIZE_SPACES_EXPRS = ", ".join(
    rf"regexp_replace({name}, '\p{{Zs}}', ' ', 'g') AS {name}"
    for name in ("title", "address")
)

FLATS_LOST_TO_UNICODE_SPACES = f"""
WITH kept AS ({_VALID_LISTINGS}), respaced AS (SELECT * REPLACE ({_NORMALIZE_SPACES_EXPRS}) FROM raw_listings)
SELECT snapshot_date, flat_hash, count(*) AS ads, min(link) AS link, min(price) AS min_price
FROM (WITH raw_listings AS (FROM respaced) {_VALID_LISTINGS}) ANTI JOIN kept USING (snapshot_date, flat_hash)
GROUP BY snapshot_date, flat_hash"""

MISPARSED_STATIONS = rf"""
WITH named AS (
    SELECT *, [part[4:] FOR part IN string_split(address, ', ') IF part SIMILAR TO 'м\. [^,]*\d'][1] AS station,
           metro[length(station) + 1:] AS rest, try_cast({_regexp_extract_or_null("rest", _MINUTES_PATTERN)} AS INT) AS true_min
    FROM ({TYPED_LISTINGS})
)
SELECT station, metro_name AS read_as, count(*) AS listings, avg(metro_min) AS avg_minutes_read,
       avg(true_min) AS avg_minutes_meant
FROM named
WHERE starts_with(metro, station) AND metro_min != true_min
GROUP BY ALL"""

MIDNIGHT_ROLLOVERS = f"""
WITH usable AS (
    SELECT *, parsed_at::TIME < '12:00' AS is_late,
           bool_or(parsed_at::TIME < '12:00') OVER (PARTITION BY snapshot_date, flat_hash) AS has_late
    FROM ({_CLEANING_OUTCOMES}) WHERE fault IS NULL
)
SELECT snapshot_date, count(*) AS usable_rows, count(*) FILTER (is_late) AS rows_after_midnight,
       count(*) FILTER (outcome = 'kept') AS flats, count(*) FILTER (outcome = 'kept' AND is_late) AS flats_dated_early,
       count(*) FILTER (outcome = 'kept' AND has_late AND NOT is_late) AS flats_with_stale_row
FROM usable
GROUP BY ALL"""
