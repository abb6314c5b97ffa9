"""DuckDB reference SQL for the final results of streaming queries that have no batch equivalent."""

from flatledger.queries.history_sql import history_states_sql
from flatledger.queries.marts_sql import DROP_PERCENT, district_history_sql

CRAWL_WINDOWS = """
SELECT snapshot_date, time_bucket(INTERVAL 5 MINUTE, parsed_at) AS window_start, count(*) AS total_rows,
       count(DISTINCT id) AS unique_ids, count(nullif(price, '')) AS valid_prices,
       count(nullif(address, '')) AS valid_addresses,
       100 * unique_ids < 90 * total_rows OR 100 * least(valid_prices, valid_addresses) < 95 * total_rows AS alert
FROM raw_listings
GROUP BY snapshot_date, window_start"""

DISTRICTS_AFTER_EACH_MERGE = district_history_sql(
    f"(SELECT *, day AS report_date FROM ({history_states_sql()}))"
)

PRICE_DROP_ALERTS = f"""
WITH compared AS (
    SELECT *, price AS new_price,
           lag(price) OVER (PARTITION BY flat_hash ORDER BY snapshot_date NULLS FIRST, effective_from, id) AS old_price
    FROM (FROM history_flats UNION ALL BY NAME FROM silver_flats)
)
SELECT snapshot_date, flat_hash, link, district, old_price, new_price, old_price - new_price AS drop_abs,
       {DROP_PERCENT} AS drop_percent
FROM compared
WHERE snapshot_date IS NOT NULL AND new_price > 0 AND old_price::HUGEINT - new_price > 100000"""
