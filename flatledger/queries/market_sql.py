"""DuckDB reference SQL for the exact market reports. Matching queries compare all candidates by brute force."""

from flatledger.functions.listing_text import ADDRESS_NOISE
from flatledger.queries.cleaning_sql import TYPED_LISTINGS
from flatledger.queries.history_sql import TIMELINE_WINDOW, version_runs_sql
from flatledger.queries.marts_sql import (
    ACTIVE_ON_REPORT_DATE,
    DISTRICTS_ON_ALL_DATES,
    PRICE_DROPS,
    UNIT_PRICE,
    REPORT_DATES,
)

_ACTIVE_LISTINGS = (
    f"SELECT *, {UNIT_PRICE} AS rate FROM history_flats WHERE is_active AND area > 0"
)

OVERVIEW = f"""
SELECT CASE grouping(okrug, district, rooms_count) WHEN 7 THEN 'all' WHEN 3 THEN 'okrug' WHEN 1 THEN 'district'
            WHEN 6 THEN 'rooms' ELSE 'okrug_rooms' END AS level,
       okrug, district, rooms_count, count(*) AS total_flats, avg(price) AS avg_price, avg(area) AS avg_area,
       median(price::DOUBLE) AS median_price, median(rate) AS median_price_per_meter,
       avg(is_apartament::INT) AS apartament_share
FROM ({_ACTIVE_LISTINGS})
GROUP BY GROUPING SETS ((), (okrug), (okrug, district), (rooms_count), (okrug, rooms_count))
HAVING count(*) > 0"""

DAILY_FLOW = f"""
WITH compared AS (
    SELECT *, effective_from = lag(effective_to) OVER timeline AS follows, lag(price) OVER timeline AS price_before,
           effective_to = lead(effective_from) OVER timeline AS is_followed
    FROM history_flats WINDOW {TIMELINE_WINDOW}
), events AS (
    SELECT effective_from::DATE AS event_date, okrug, follows IS NULL AS is_new, NOT follows AS is_back,
           follows AND price < price_before AS is_cut, follows AND price > price_before AS is_raise
    FROM compared
    UNION ALL BY NAME
    SELECT effective_to::DATE AS event_date, okrug, NOT is_active AND is_followed IS NOT TRUE AS is_gone FROM compared
)
SELECT event_date, okrug, count(*) FILTER (is_new) AS new_flats, count(*) FILTER (is_back) AS returned,
       count(*) FILTER (is_cut) AS price_cuts, count(*) FILTER (is_raise) AS price_raises,
       count(*) FILTER (is_gone) AS removed
FROM events
GROUP BY ALL
HAVING new_flats + returned + price_cuts + price_raises + removed > 0"""

DISTRICT_TREND = f"""
WITH days AS MATERIALIZED (
    SELECT report_date, okrug, district, median_price_per_meter AS level
    FROM ({DISTRICTS_ON_ALL_DATES}) WHERE median_price_per_meter IS NOT NULL
)
SELECT d.report_date, okrug, district, d.level AS median_price_per_meter,
       max(e.level) FILTER (e.report_date = d.report_date - 7) AS week_ago_median,
       100 * (d.level::HUGEINT - week_ago_median) / nullif(week_ago_median, 0) AS week_change_percent,
       avg(e.level) FILTER (e.report_date > d.report_date - 7) AS smoothed_median,
       rank() OVER (PARTITION BY d.report_date ORDER BY d.level DESC)::INT AS price_rank
FROM days d JOIN days e USING (okrug, district)
WHERE e.report_date BETWEEN d.report_date - 7 AND d.report_date
GROUP BY d.report_date, okrug, district, d.level"""

TOP_PRICE_DROPS = f"""
SELECT district,
       row_number() OVER (here ORDER BY drop_percent DESC, drop_abs DESC, flat_hash, link, new_price)::INT AS place,
       flat_hash, link, old_price, new_price, drop_percent, drop_abs, count(*) OVER here AS district_drops
FROM ({PRICE_DROPS})
WINDOW here AS (PARTITION BY district)
QUALIFY place <= 10"""

MATCHED_PRICE_INDEX = f"""
WITH mondays AS (
    SELECT report_date FROM ({REPORT_DATES}) WHERE isodow(report_date) = 1
), prices AS (
    SELECT report_date AS week, flat_hash, okrug, price FROM history_flats JOIN mondays ON {ACTIVE_ON_REPORT_DATE}
    WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY flat_hash, report_date ORDER BY effective_from DESC, id DESC) = 1
), matches AS (
    SELECT later.week, later.okrug, later.price / earlier.price AS ratio
    FROM prices later JOIN prices earlier ON earlier.flat_hash = later.flat_hash AND earlier.week = later.week - 7
), links AS (
    SELECT week, okrug, count(ratio) AS matched_flats, coalesce(geomean(ratio), 1) AS week_ratio
    FROM (SELECT DISTINCT okrug, unnest((SELECT list(report_date) FROM mondays)) AS week FROM history_flats)
    LEFT JOIN matches USING (week, okrug)
    GROUP BY week, okrug
)
SELECT *, 100 * product(week_ratio) OVER (PARTITION BY okrug ORDER BY week) AS price_index FROM links"""

PRICE_PATHS = f"""
WITH flats AS (
    SELECT flat_hash, count(*) AS versions, count(DISTINCT link) AS links,
           list(price ORDER BY effective_from, id) FILTER (price IS DISTINCT FROM price_before) AS prices,
           string_agg(CASE WHEN price < price_before THEN 'v' WHEN price > price_before THEN '^' ELSE '' END, ''
                      ORDER BY effective_from, id) AS steps,
           bool_or(is_active) AS on_offer
    FROM (SELECT *, lag(price) OVER timeline AS price_before FROM history_flats WINDOW {TIMELINE_WINDOW})
    GROUP BY flat_hash
)
SELECT flat_hash, versions, links, prices, length(replace(steps, '^', '')) AS cuts,
       length(replace(steps, 'v', '')) AS raises, length(list_max(string_split(steps, '^'))) AS longest_cut_run,
       IF(prices[1] > 0, 100 * (prices[-1]::HUGEINT - prices[1]) / prices[1], NULL) AS total_change_percent, on_offer
FROM flats"""

LISTING_SPELLS = f"""
WITH spells AS (
    SELECT flat_hash, run_no::INT AS spell_no, arg_min(okrug, turn) AS okrug, arg_min(rooms_count, turn) AS rooms_count,
           min(effective_from)::DATE AS started_on,
           IF(arg_max(is_active, turn), NULL, arg_max(effective_to, turn)::DATE) AS ended_on,
           arg_min(price, turn) AS first_price, arg_max(price, turn) AS last_price, count(*) AS versions
    FROM ({version_runs_sql("gap_days <= 2")})
    GROUP BY flat_hash, run_no
)
SELECT flat_hash, spell_no, okrug, rooms_count, started_on, ended_on,
       greatest(0, coalesce(ended_on, (SELECT max(effective_from)::DATE FROM history_flats)) - started_on)::INT
           AS days_listed,
       first_price, last_price, versions
FROM spells"""

SURVIVAL = f"""
WITH spells AS (
    SELECT * FROM ({LISTING_SPELLS}) WHERE started_on != (SELECT min(effective_from)::DATE FROM history_flats)
), lengths AS (
    SELECT rooms_count, days_listed,
           (SELECT count(*) FROM spells o
            WHERE o.rooms_count = s.rooms_count AND o.days_listed >= s.days_listed) AS at_risk,
           count(ended_on) AS removed, count(*) - count(ended_on) AS censored
    FROM spells s
    GROUP BY rooms_count, days_listed
)
SELECT *, product(1 - removed / at_risk) OVER (PARTITION BY rooms_count ORDER BY days_listed) AS survival
FROM lengths"""

MISPRICED_FLATS = f"""
WITH compared AS (
    SELECT id, flat_hash, okrug, district, rooms_count, rate AS price_per_meter, count(*) OVER alike AS peers,
           quantile_cont(rate, 0.25) OVER alike AS q1, median(rate) OVER alike AS median,
           quantile_cont(rate, 0.75) OVER alike AS q3
    FROM ({_ACTIVE_LISTINGS}) WHERE district IS NOT NULL
    WINDOW alike AS (PARTITION BY okrug, district, rooms_count)
)
SELECT *, IF(price_per_meter < q1, 'low', 'high') AS side
FROM compared
WHERE peers >= 10 AND greatest(q1 - price_per_meter, price_per_meter - q3) > 1.5 * (q3 - q1) + 1e-7"""

COMPARABLE_VALUATIONS = f"""
WITH offers AS ({_ACTIVE_LISTINGS}), nearest AS (
    SELECT own.id, abs(own.area - peer.area) AS gap, peer.rate AS peer_rate
    FROM offers own JOIN offers peer USING (okrug, district, rooms_count)
    WHERE own.id != peer.id
    QUALIFY row_number() OVER (PARTITION BY own.id ORDER BY gap, peer.id) <= 5
)
SELECT id, price, count(gap)::INT AS comparables, max(gap)::DECIMAL(10, 2) AS max_area_gap,
       area::DOUBLE * median(peer_rate) AS estimated_price
FROM offers LEFT JOIN nearest USING (id)
GROUP BY id, price, area"""

ADDRESS_PRICE_COMPARISON = f"""
SELECT snapshot_date, id, address, price_per_meter, count(*) OVER here AS ads,
       rank() OVER (here ORDER BY price_per_meter) - 1 AS cheaper_ads,
       median(price_per_meter) OVER here AS address_median, price_per_meter / address_median AS ratio
FROM ({TYPED_LISTINGS})
WHERE address != '' AND NOT is_fake
WINDOW here AS (PARTITION BY snapshot_date, address)"""

TRIMMED_UNIT_PRICES = f"""
WITH RECURSIVE passes AS (
    SELECT okrug, district, count(*) AS total_flats, 0 AS rounds, list(rate) AS rates FROM ({_ACTIVE_LISTINGS}) GROUP BY ALL
    UNION ALL
    SELECT okrug, district, total_flats, rounds + 1, kept
    FROM (SELECT *, [rate FOR rate IN rates IF abs(rate - mean) <= 3 * deviation + 1e-7] AS kept
          FROM (SELECT *, list_avg(rates) AS mean, list_stddev_pop(rates) AS deviation FROM passes))
    WHERE len(kept) < len(rates)
)
SELECT okrug, district, total_flats, len(rates) AS kept_flats, rounds, list_avg(rates) AS mean_rate,
       list_min(rates) AS min_rate, list_max(rates) AS max_rate
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY okrug, district)"""

FUZZY_DUPLICATE_PAIRS = rf"""
WITH flats AS (
    SELECT *, lower(regexp_replace(address, '{ADDRESS_NOISE}', '', 'g')) AS spelling,
           regexp_replace(address, '\D', '', 'g') AS digits,
           -- This Levenshtein distance counts bytes, so the Cyrillic letters are moved into ASCII.
           array_to_string([IF(one >= 'а', chr(unicode(one) - 1007), one) FOR one IN split(spelling, '')], '')
               AS narrow
    FROM silver_flats WHERE snapshot_date = (SELECT max(snapshot_date) FROM silver_flats)
)
SELECT a.flat_hash AS flat_hash_a, b.flat_hash AS flat_hash_b, levenshtein(a.narrow, b.narrow)::INT AS distance,
       abs(a.area - b.area)::DECIMAL(10, 2) AS area_gap, a.price AS price_a, b.price AS price_b
FROM flats a JOIN flats b USING (okrug, district, rooms_count, floor, total_floors, digits)
WHERE a.flat_hash < b.flat_hash AND area_gap <= 1 AND distance <= 4"""

IDENTITY_GROUPS = """
WITH RECURSIVE usages AS (
    SELECT DISTINCT flat_hash, nullif(link, '') AS link FROM history_flats
), reached AS (
    SELECT flat_hash, flat_hash AS origin FROM usages
    UNION
    SELECT partner.flat_hash, origin FROM reached JOIN usages USING (flat_hash) JOIN usages partner USING (link)
), members AS (
    SELECT flat_hash, min(origin) AS group_id FROM reached GROUP BY ALL
)
SELECT flat_hash, groups.*
FROM members JOIN (
    SELECT group_id, count(DISTINCT flat_hash) AS group_flats, count(DISTINCT nullif(link, '')) AS group_links,
           min(effective_from) AS first_seen
    FROM members JOIN history_flats USING (flat_hash)
    GROUP BY ALL
) AS groups USING (group_id)"""

SAVED_SEARCH_RESULTS = """
SELECT snapshot_date, flat_hash, link, okrug, district, rooms_count, area, price, metro_name, metro_min
FROM silver_flats
WHERE snapshot_date BETWEEN '2025-12-18' AND '2025-12-21' AND okrug IN ('ЗАО', 'ЦАО') AND rooms_count IN (1, 2)
  AND price <= 40000000 AND metro_type = 'walk' AND metro_min <= 15"""
