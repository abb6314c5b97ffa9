"""DuckDB reference SQL for the data quality queries."""

from flatledger import schemas
from flatledger.queries.cleaning_sql import CLEANED_SNAPSHOTS

RAW_GATE = """
WITH counted AS (
    SELECT snapshot_date, count(*) AS total_rows, count(DISTINCT id) AS unique_ids,
           count(nullif(price, '')) AS valid_prices, count(nullif(address, '')) AS valid_addresses,
           count(nullif(metro, '')) AS valid_metro, count(nullif(description, '')) AS valid_description
    FROM raw_listings
    GROUP BY ALL
)
SELECT *, unique_ids / total_rows AS unique_ids_rate, valid_prices / total_rows AS valid_prices_rate,
       valid_addresses / total_rows AS valid_addresses_rate, valid_metro / total_rows AS valid_metro_rate,
       valid_description / total_rows AS valid_description_rate,
       CASE WHEN 100 * unique_ids < 90 * total_rows THEN 'unique_ids_rate'
            WHEN 100 * valid_prices < 95 * total_rows THEN 'valid_prices_rate'
            WHEN 100 * valid_addresses < 95 * total_rows THEN 'valid_addresses_rate' END AS failed_rule,
       failed_rule IS NULL AS passed
FROM counted"""

SILVER_GATE = f"""
WITH profile AS (
    SELECT snapshot_date, raw_count, count(flat_hash) AS silver_count, raw_count - silver_count AS removed,
           100 * removed / raw_count AS percent_removed, count(DISTINCT district) AS districts,
           count(DISTINCT okrug) AS okrugs, min(area) AS min_area, max(area) AS max_area, min(price) AS min_price
    FROM (SELECT snapshot_date, count(*) AS raw_count FROM raw_listings GROUP BY ALL)
    LEFT JOIN ({CLEANED_SNAPSHOTS}) USING (snapshot_date)
    GROUP BY snapshot_date, raw_count
)
SELECT *,
       CASE WHEN silver_count = 0 THEN 'silver_count' WHEN 4 * removed > raw_count THEN 'percent_removed'
            WHEN okrugs > 12 THEN 'okrugs' WHEN min_area < 5 THEN 'min_area'
            WHEN min_price < 1000000 THEN 'min_price' END AS failed_rule,
       failed_rule IS NULL AS passed, districts > 127 AS warn_districts, (max_area > 1500) IS TRUE AS warn_area
FROM profile"""

QUALITY_LOG = f"""
WITH results AS (
    SELECT snapshot_date, 'raw' AS layer, rule.*
    FROM ({RAW_GATE}), LATERAL (VALUES
        ('total_rows', total_rows::DOUBLE, 1, NULL, 'fail'),
        ('unique_ids_rate', unique_ids_rate, 0.90, NULL, 'fail'),
        ('valid_prices_rate', valid_prices_rate, 0.95, NULL, 'fail'),
        ('valid_addresses_rate', valid_addresses_rate, 0.95, NULL, 'fail'),
        ('valid_metro_rate', valid_metro_rate, NULL, NULL, 'info'),
        ('valid_description_rate', valid_description_rate, NULL, NULL, 'info')
    ) AS rule (metric, value, at_least, at_most, severity)
    UNION ALL
    SELECT snapshot_date, 'silver', rule.*
    FROM ({SILVER_GATE}), LATERAL (VALUES
        ('silver_count', silver_count::DOUBLE, 1, NULL, 'fail'),
        ('percent_removed', percent_removed, NULL, 25, 'fail'),
        ('okrugs', okrugs, NULL, 12, 'fail'),
        ('min_area', min_area, 5, NULL, 'fail'),
        ('min_price', min_price, 1000000, NULL, 'fail'),
        ('districts', districts, NULL, 127, 'warn'),
        ('max_area', max_area, NULL, 1500, 'warn')
    ) AS rule
)
SELECT snapshot_date AS run_date, layer, metric, value, coalesce(at_least, at_most)::DOUBLE AS threshold, severity,
       (value < at_least OR value > at_most) IS NOT TRUE AS passed
FROM results"""

STAGE_VIOLATIONS = f"""
SELECT snapshot_date, flat_hash, rule, bad_value
FROM silver_flats, LATERAL (VALUES
    ('okrug', okrug, okrug IN {schemas.OKRUGS}),
    ('metro_type', metro_type, metro_type IN ('walk', 'transport')),
    ('title', title, length(title) <= 100),
    ('district', district, length(district) <= 100),
    ('metro_name', metro_name, length(metro_name) <= 100),
    ('city', city, length(city) <= 50),
    ('price', price::VARCHAR, price > 0),
    ('floor', floor::VARCHAR, floor <= total_floors)
) AS checks (rule, bad_value, holds)
WHERE NOT holds"""

SHRINKAGE = """
WITH days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS day_before
    FROM (SELECT DISTINCT snapshot_date FROM silver_flats)
), former AS (
    SELECT days.snapshot_date, flat_hash FROM days JOIN silver_flats s ON s.snapshot_date = day_before
    UNION
    SELECT snapshot_date, flat_hash FROM days JOIN history_flats ON is_active = (day_before IS NULL) WHERE is_active
), compared AS (
    SELECT snapshot_date, count(s.flat_hash) AS flats, count(former.flat_hash) AS previous_flats,
           count(*) - flats AS lost, count(*) - previous_flats AS gained
    FROM silver_flats s FULL JOIN former USING (snapshot_date, flat_hash)
    GROUP BY snapshot_date
)
SELECT compared.*, 100 * (previous_flats - flats) / nullif(previous_flats, 0) AS shrink_percent,
       4 * (previous_flats - flats) > previous_flats AS blocked, (snapshot_date - day_before - 1)::INT AS skipped_dates
FROM compared JOIN days USING (snapshot_date)"""
