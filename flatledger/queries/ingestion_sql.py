"""DuckDB reference SQL for the ingestion queries that can be expressed in SQL."""

from flatledger.queries.cleaning_sql import TYPED_LISTINGS

PRICE_BANDS = f"""
WITH RECURSIVE prices AS MATERIALIZED (
    SELECT rooms_count, price, count(*) AS listings, row_number() OVER (PARTITION BY rooms_count ORDER BY price) AS step
    FROM ({TYPED_LISTINGS})
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM raw_listings)
      AND rooms_count IS NOT NULL AND price IS NOT NULL
    GROUP BY rooms_count, price
), walk AS (
    SELECT unnest([60, 5]) AS max_pages, *, 1 AS band_no, listings AS filled FROM prices WHERE step = 1
    UNION ALL
    SELECT max_pages, p.*, band_no + (filled + p.listings > 28 * max_pages)::INT,
           p.listings + IF(filled + p.listings > 28 * max_pages, 0, filled)
    FROM walk JOIN prices p ON p.rooms_count = walk.rooms_count AND p.step = walk.step + 1
)
SELECT max_pages, rooms_count, band_no, min(price) AS min_price, max(price) AS max_price, max(filled) AS listings,
       max(filled) <= 28 * max_pages AS fits
FROM walk
GROUP BY max_pages, rooms_count, band_no"""

REPAIRED_ARCHIVE_TOTALS = """
WITH doubled AS (
    SELECT snapshot_date FROM raw_listings GROUP BY ALL HAVING 10 * count(DISTINCT id) < 9 * count(*)
), archive AS (
    SELECT DISTINCT *, true AS rewritten FROM raw_listings SEMI JOIN doubled USING (snapshot_date)
    UNION ALL
    SELECT *, false FROM raw_listings ANTI JOIN doubled USING (snapshot_date)
)
SELECT strftime(snapshot_date, '%Y') AS year, strftime(snapshot_date, '%m') AS month,
       strftime(snapshot_date, '%d') AS day, rewritten, count(*) AS row_count, count(DISTINCT id) AS unique_ids,
       count(*) - count(price) AS null_prices, count(*) FILTER (price = '') AS empty_prices,
       coalesce(sum(length(description)), 0)::BIGINT AS description_chars, max(parsed_at) AS last_parsed_at
FROM archive
GROUP BY ALL"""
