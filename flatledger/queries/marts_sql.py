"""DuckDB reference SQL for the mart queries."""

from flatledger import schemas
from flatledger.queries.cleaning_sql import CLEANED_SNAPSHOTS
from flatledger.queries.history_sql import (
    CHANGE_SET,
    HISTORY_AFTER_ALL_MERGES,
    MERGE_COUNTS,
    NEXT_STAGE,
    OPEN_END,
    TIMELINE_WINDOW,
)
from flatledger.queries.quality_sql import RAW_GATE, SILVER_GATE

UNIT_PRICE = "IF(area > 0, 100 * price::HUGEINT / (100 * area)::BIGINT, NULL)"
REPORT_DATES = """
SELECT unnest(generate_series(DATE '2025-08-18', DATE '2025-12-16', INTERVAL 1 DAY))::DATE AS report_date"""
ACTIVE_ON_REPORT_DATE = (
    "effective_from::DATE <= report_date AND report_date < effective_to::DATE"
)


def divide_half_up_sql(dividend: str, divisor: str) -> str:
    """Build SQL that divides two integers, rounding half away from zero without floating-point arithmetic."""
    return f"(sign({dividend}) * ((2 * abs(({dividend})::HUGEINT) + {divisor}) // (2 * ({divisor})::HUGEINT)))"


def _divide_half_even_sql(dividend: str, divisor: str) -> str:
    """Build SQL that divides two integers, rounding half to even."""
    tie_correction = f"(2 * abs({dividend}) % (4 * {divisor}) = {divisor})::INT"
    return f"({divide_half_up_sql(dividend, divisor)} - sign({dividend}) * {tie_correction})"


_LISTING_STRUCT = f"struct_pack(rate := {UNIT_PRICE}, price := price::HUGEINT, hundredths := (100 * area)::HUGEINT)"
_MEDIAN_LISTINGS = f"""list_transform([list_sort(list({_LISTING_STRUCT}) FILTER (area > 0))],
    lambda offers: [offers[(len(offers) + 1) // 2], offers[len(offers) // 2 + 1]])"""
_MEDIAN_UNIT_PRICE = _divide_half_even_sql(
    "50 * (m[1].price * m[2].hundredths + m[2].price * m[1].hundredths)",
    "m[1].hundredths * m[2].hundredths",
)
_DROP_IN_BASIS_POINTS = divide_half_up_sql(
    "10000 * (old_price::HUGEINT - new_price)", "old_price"
)
DROP_PERCENT = f"({_DROP_IN_BASIS_POINTS}::INT * 0.01)::DECIMAL(6, 2)"
_AVG_PRICE_EXPR = f"{divide_half_up_sql('sum(price)', 'count(*)')}::BIGINT AS avg_price"
_UNIT_PRICE_AGGREGATES = f"""round(round(favg({UNIT_PRICE}), 6))::BIGINT AS avg_price_per_meter,
       list_transform({_MEDIAN_LISTINGS}, lambda m: {_MEDIAN_UNIT_PRICE})[1]::BIGINT AS median_price_per_meter"""

DISTRICT_CURRENT = f"""
SELECT okrug, district, count(*) AS total_flats, {_AVG_PRICE_EXPR}, {_UNIT_PRICE_AGGREGATES},
       min(price) AS min_price, max(price) AS max_price
FROM history_flats WHERE is_active
GROUP BY okrug, district"""

METRO_CURRENT = f"""
SELECT metro_name, count(*) AS total_flats, {_AVG_PRICE_EXPR}, {_UNIT_PRICE_AGGREGATES},
       ({divide_half_up_sql("100 * sum(walk)", "count(walk)")}::BIGINT * 0.01)::DECIMAL(12, 2) AS avg_walking_min
FROM (SELECT *, IF(metro_type = 'walk', metro_min, NULL) AS walk FROM history_flats WHERE is_active)
GROUP BY metro_name
HAVING count(metro_name) > 20 AND count(walk) > 0"""

PRICE_DROPS = f"""
SELECT flat_hash, link, district, area, rooms_count, old_price, new_price, {DROP_PERCENT} AS drop_percent,
       old_price - new_price AS drop_abs
FROM (SELECT *, price AS new_price, lag(price) OVER timeline AS old_price FROM history_flats WINDOW {TIMELINE_WINDOW})
WHERE is_active AND new_price > 0 AND old_price::HUGEINT - new_price > 100000"""

MART_CONTROL_TOTALS = f"""
SELECT 'dm_district_current' AS mart, count(*) AS row_count, coalesce(sum(total_flats), 0)::BIGINT AS flats,
       coalesce(sum(median_price_per_meter), 0)::DECIMAL(38, 0) AS control_sum
FROM ({DISTRICT_CURRENT})
UNION ALL
SELECT 'dm_metro_current', count(*), coalesce(sum(total_flats), 0)::BIGINT,
       coalesce(sum(median_price_per_meter), 0)::DECIMAL(38, 0)
FROM ({METRO_CURRENT})
UNION ALL
SELECT 'dm_price_drops', count(*), count(DISTINCT flat_hash), coalesce(sum(drop_abs), 0)::DECIMAL(38, 0)
FROM ({PRICE_DROPS})"""


def district_history_sql(from_clause: str) -> str:
    """Build SQL for the district history mart, given a FROM clause that pairs versions with each `report_date`."""
    return f"""
SELECT report_date, okrug, district, count(*) AS total_flats, {_UNIT_PRICE_AGGREGATES}
FROM {from_clause}
WHERE district IS NOT NULL AND {ACTIVE_ON_REPORT_DATE}
GROUP BY report_date, okrug, district"""


DISTRICTS_ON_LAST_DATE = district_history_sql(
    "(SELECT *, max(effective_from::DATE) OVER () AS report_date FROM history_flats)"
)

DISTRICTS_ON_ALL_DATES = district_history_sql(
    f"history_flats JOIN ({REPORT_DATES}) ON {ACTIVE_ON_REPORT_DATE}"
)

HISTORY_AFTER_BACKFILL = f"""
WITH silver_flats AS MATERIALIZED (
    SELECT * FROM ({CLEANED_SNAPSHOTS})
    WHERE snapshot_date IN (SELECT snapshot_date FROM ({RAW_GATE}) WHERE passed)
      AND snapshot_date IN (SELECT snapshot_date FROM ({SILVER_GATE}) WHERE passed)
)
SELECT * FROM ({HISTORY_AFTER_ALL_MERGES})"""

DAILY_STATUS = f"""
WITH gates AS MATERIALIZED (
    SELECT snapshot_date, r.total_rows, s.silver_count, r.failed_rule AS raw_rule, s.failed_rule AS silver_rule
    FROM ({RAW_GATE}) r JOIN ({SILVER_GATE}) s USING (snapshot_date)
), silver_flats AS MATERIALIZED (
    SELECT * FROM ({CLEANED_SNAPSHOTS})
    WHERE snapshot_date IN (SELECT snapshot_date FROM gates WHERE coalesce(raw_rule, silver_rule) IS NULL)
)
SELECT snapshot_date,
       CASE WHEN raw_rule IS NOT NULL THEN 'raw' WHEN silver_rule IS NOT NULL THEN 'silver'
            WHEN NOT passed THEN 'merge' END AS failed_gate,
       coalesce(raw_rule, silver_rule) AS failed_rule, total_rows AS raw_rows,
       IF(raw_rule IS NULL, silver_count, NULL) AS silver_rows, total_in_stage, active_after_merge, total_in_history,
       IF(raw_rule IS NULL, 13, 6)::BIGINT AS logged_metrics
FROM gates LEFT JOIN ({MERGE_COUNTS}) USING (snapshot_date)"""

_VALID_DISTRICT_FILTER = "coalesce(length(district), 0) <= 100"
_VALID_LOCATION_FILTER = f"okrug IN {schemas.OKRUGS} AND {_VALID_DISTRICT_FILTER}"
_CONTROL_TOTAL_EXPRS = """count(*) AS row_count, coalesce(sum(total_flats), 0)::BIGINT AS flats,
           coalesce(sum(median_price_per_meter), 0)::DECIMAL(38, 0) AS control_sum"""
PUBLISHED_MART_TOTALS = f"""
WITH night AS MATERIALIZED (
    SELECT snapshot_date AS report_date FROM ({MERGE_COUNTS})
    WHERE passed AND snapshot_date = (SELECT min(snapshot_date) FROM silver_flats)
), changes AS MATERIALIZED (
    SELECT * FROM ({CHANGE_SET}) WHERE EXISTS (FROM night)
), merged AS MATERIALIZED (
    SELECT h.* REPLACE (is_active AND changed_at IS NULL AS is_active,
                        coalesce(changed_at, effective_to) AS effective_to)
    FROM history_flats h LEFT JOIN changes ON id = version_id
    UNION ALL BY NAME
    SELECT *, 1::HUGEINT << 63 AS id, parsed_at AS effective_from, {OPEN_END} AS effective_to, true AS is_active
    FROM ({NEXT_STAGE}) ANTI JOIN (FROM history_flats WHERE is_active) USING (flat_hash, price)
    WHERE EXISTS (FROM night)
), series AS MATERIALIZED (
    SELECT * FROM ({DISTRICTS_ON_ALL_DATES}) ANTI JOIN night USING (report_date)
    UNION ALL ({district_history_sql("merged, night")})
)
SELECT 'dm_district_history' AS mart, report_date, {_CONTROL_TOTAL_EXPRS}
FROM series WHERE {_VALID_LOCATION_FILTER} GROUP BY report_date
UNION ALL (
    WITH history_flats AS (FROM merged)
    SELECT 'dm_district_current', NULL, {_CONTROL_TOTAL_EXPRS} FROM ({DISTRICT_CURRENT}) WHERE {_VALID_LOCATION_FILTER}
    UNION ALL
    SELECT 'dm_metro_current', NULL, {_CONTROL_TOTAL_EXPRS}
    FROM ({METRO_CURRENT}) WHERE length(metro_name) <= 100 AND abs(avg_walking_min) < 100
    UNION ALL
    SELECT 'dm_price_drops', NULL, count(*), count(DISTINCT flat_hash), coalesce(sum(drop_abs), 0)::DECIMAL(38, 0)
    FROM ({PRICE_DROPS}) WHERE length(flat_hash) <= 32 AND {_VALID_DISTRICT_FILTER}
)"""
