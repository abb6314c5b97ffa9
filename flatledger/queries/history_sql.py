"""DuckDB reference SQL for the history queries. Merges are replayed one day at a time."""

from flatledger import schemas
from flatledger.queries.quality_sql import STAGE_VIOLATIONS

OPEN_END = f"TIMESTAMP '{schemas.OPEN_END_TIMESTAMP}'"
TIMELINE_WINDOW = "timeline AS (PARTITION BY flat_hash ORDER BY effective_from, id)"
_FLAT_COLUMNS = ", ".join(schemas.FLAT.names)
_VERSION_COLUMNS = f"{_FLAT_COLUMNS}, effective_from, effective_to, is_active"
_FIRST_DAY_FILTER = "snapshot_date = (SELECT min(snapshot_date) FROM silver_flats)"

VALID_STAGE_ROWS = f"SELECT * FROM silver_flats ANTI JOIN ({STAGE_VIOLATIONS}) USING (snapshot_date, flat_hash)"


def history_states_sql(date_filter: str = "true", start: str = "true") -> str:
    """Build SQL for the history after each snapshot matching `date_filter`; step 0 is the versions matching `start`."""
    history_columns = ", ".join(f"h.{name}" for name in schemas.FLAT.names)
    return f"""
WITH RECURSIVE staged AS MATERIALIZED ({VALID_STAGE_ROWS}),
calendar AS MATERIALIZED (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS step, max(parsed_at) AS last_seen
    FROM (SELECT DISTINCT snapshot_date FROM silver_flats WHERE {date_filter}) LEFT JOIN staged USING (snapshot_date)
    GROUP BY snapshot_date
), state AS (
    SELECT 0::BIGINT AS step, NULL::DATE AS day, NULL::VARCHAR AS event, NULL::DATE AS opened_on, {_VERSION_COLUMNS}
    -- One row of nulls keeps the steps going while the history is empty.
    FROM (SELECT * FROM history_flats WHERE {start} UNION ALL BY NAME SELECT false AS is_active)
    UNION ALL (
        SELECT c.step, c.snapshot_date,
               CASE WHEN NOT h.is_active OR c.last_seen IS NULL THEN NULL
                    WHEN s.flat_hash IS NULL THEN 'missing' WHEN s.price != h.price THEN 'changed' END AS closing,
               h.opened_on, {history_columns}, h.effective_from,
               CASE closing WHEN 'missing' THEN c.last_seen WHEN 'changed' THEN s.parsed_at ELSE h.effective_to END,
               h.is_active AND closing IS NULL
        FROM state h
        JOIN calendar c ON c.step = h.step + 1
        LEFT JOIN staged s ON s.snapshot_date = c.snapshot_date AND s.flat_hash = h.flat_hash
        UNION ALL
        SELECT step, snapshot_date, 'opened', snapshot_date, {_FLAT_COLUMNS}, parsed_at, {OPEN_END}, true
        FROM staged s JOIN calendar USING (snapshot_date)
        WHERE step = (SELECT max(step) + 1 FROM state)
          AND (flat_hash, price) NOT IN (SELECT (flat_hash, price) FROM state WHERE is_active)
    )
)
SELECT * FROM state WHERE flat_hash IS NOT NULL"""


def _final_state_sql(states_sql: str, columns: str = _VERSION_COLUMNS) -> str:
    return f"SELECT {columns} FROM ({states_sql}) QUALIFY step = max(step) OVER ()"


NEXT_STAGE = f"SELECT {_FLAT_COLUMNS}, parsed_at FROM ({VALID_STAGE_ROWS}) WHERE {_FIRST_DAY_FILTER}"

HISTORY_AFTER_NEXT_MERGE = _final_state_sql(history_states_sql(_FIRST_DAY_FILTER))

HISTORY_AFTER_ALL_MERGES = _final_state_sql(history_states_sql())

REBUILT_HISTORY = _final_state_sql(
    history_states_sql(start="false"), f"opened_on, {_VERSION_COLUMNS}"
)

MERGE_COUNTS = f"""
WITH sizes AS (
    SELECT snapshot_date, count(flat_hash) AS total_in_stage
    FROM (SELECT DISTINCT snapshot_date FROM silver_flats) LEFT JOIN ({VALID_STAGE_ROWS}) USING (snapshot_date)
    GROUP BY ALL
)
SELECT snapshot_date, total_in_stage, count(*) FILTER (event = 'missing') AS closed_missing,
       count(*) FILTER (event = 'changed') AS closed_changed, count(*) FILTER (event = 'opened') AS inserted,
       count(*) FILTER (is_active) AS active_after_merge, count(flat_hash) AS total_in_history,
       total_in_stage > 0 AND total_in_stage = active_after_merge AS passed
FROM sizes LEFT JOIN ({history_states_sql()}) ON day = snapshot_date
GROUP BY snapshot_date, total_in_stage"""

_COMPARED_COLUMNS = "flat_hash, link, price, effective_from, effective_to, is_active"
_SKIP_SECOND_DAY_FILTER = "snapshot_date NOT IN (SELECT DISTINCT snapshot_date FROM silver_flats ORDER BY 1 LIMIT 1 OFFSET 1)"
LATE_DAY_CORRECTIONS = f"""
WITH flawed AS ({_final_state_sql(history_states_sql(_SKIP_SECOND_DAY_FILTER), _COMPARED_COLUMNS)}),
     repaired AS ({_final_state_sql(history_states_sql(), _COMPARED_COLUMNS)})
SELECT 'remove' AS action, * FROM (FROM flawed EXCEPT ALL FROM repaired)
UNION ALL
SELECT 'add', * FROM (FROM repaired EXCEPT ALL FROM flawed)"""

CHANGE_SET = f"""
WITH stage AS ({NEXT_STAGE})
SELECT flat_hash,
       CASE WHEN s.price IS NULL THEN 'removed' WHEN h.id IS NOT NULL THEN 'repriced'
            WHEN flat_hash IN (SELECT flat_hash FROM history_flats) THEN 'returned' ELSE 'new' END AS change_type,
       h.id AS version_id, h.price AS old_price, s.price AS new_price,
       coalesce(s.parsed_at, (SELECT max(parsed_at) FROM stage)) AS changed_at
FROM (FROM history_flats WHERE is_active) h FULL JOIN stage s USING (flat_hash)
WHERE h.price IS DISTINCT FROM s.price AND EXISTS (FROM stage)"""

_TRACKED_COLUMNS = ("price", "area", "link", "metro_name", "metro_min")
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"IF({name} IS DISTINCT FROM lag({name}) OVER flat, '{name}', NULL)"
    for name in _TRACKED_COLUMNS
)
TRACKED_VERSIONS = f"""
WITH calendar AS (
    SELECT snapshot_date, max(parsed_at) AS last_seen FROM silver_flats GROUP BY ALL
), every_day AS (
    SELECT flat_hash, first_day, calendar.*
    FROM (SELECT flat_hash, min(snapshot_date) AS first_day FROM silver_flats GROUP BY ALL)
    JOIN calendar ON snapshot_date >= first_day
), events AS (
    SELECT *, CASE WHEN parsed_at IS NULL THEN 'absent' WHEN snapshot_date = first_day THEN 'new'
                   WHEN lag(parsed_at) OVER flat IS NULL THEN 'returned' ELSE concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS cause
    FROM every_day LEFT JOIN silver_flats USING (flat_hash, snapshot_date)
    WINDOW flat AS (PARTITION BY flat_hash ORDER BY snapshot_date)
), ended AS (
    SELECT *, lead(coalesce(parsed_at, last_seen)) OVER (PARTITION BY flat_hash ORDER BY snapshot_date) AS ends
    FROM events WHERE cause != ''
)
SELECT flat_hash, row_number() OVER (PARTITION BY flat_hash ORDER BY snapshot_date)::INT AS version_no, cause,
       {", ".join(_TRACKED_COLUMNS)}, parsed_at AS effective_from, coalesce(ends, {OPEN_END}) AS effective_to,
       ends IS NULL AS is_active
FROM ended WHERE cause != 'absent'"""

ROLLED_BACK_HISTORY = f"""
SELECT id, {_FLAT_COLUMNS}, effective_from, IF(undone, {OPEN_END}, effective_to) AS effective_to,
       h.is_active OR undone AS is_active, undone AND NOT h.is_active AS reopened
FROM (SELECT *, effective_to::DATE > '2025-11-03' AS undone FROM history_flats) h
WHERE effective_from::DATE <= '2025-11-03'"""

HISTORY_VIOLATIONS = f"""
WITH compared AS (
    SELECT *, count(*) FILTER (is_active) OVER (PARTITION BY flat_hash) AS active,
           max(effective_to) OVER (timeline ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM history_flats WINDOW {TIMELINE_WINDOW}
)
SELECT id, flat_hash, rule
FROM compared, LATERAL (VALUES
    ('several_active', is_active AND active > 1),
    ('flag_mismatch', is_active = (effective_to != {OPEN_END})),
    ('inverted', effective_from > effective_to),
    ('same_day', effective_from::DATE = effective_to::DATE),
    ('overlap', reached > effective_from),
    ('bad_price', price <= 0),
    ('bad_area', area <= 0),
    ('floor_above_top', floor > total_floors),
    ('no_district', district IS NULL)
) AS checks (rule, broken)
WHERE broken"""


def version_runs_sql(same_run_condition: str) -> str:
    """Build SQL that assigns each version a `run_no`. `same_run_condition` may use `gap_days` and `price_before`."""
    return f"""
WITH compared AS (
    SELECT *, lag(price) OVER timeline AS price_before,
           effective_from::DATE - lag(effective_to::DATE) OVER timeline AS gap_days
    FROM history_flats WINDOW {TIMELINE_WINDOW}
)
SELECT *, count(*) FILTER (({same_run_condition}) IS NOT TRUE) OVER timeline AS run_no, row_number() OVER timeline AS turn
FROM compared WINDOW {TIMELINE_WINDOW}"""


COMPACTED_HISTORY = f"""
SELECT arg_min(id, turn) AS id, flat_hash, arg_min(link, turn) AS link, arg_min(price, turn) AS price,
       arg_min(effective_from, turn) AS effective_from, arg_max(effective_to, turn) AS effective_to,
       arg_max(is_active, turn) AS is_active, count(*) AS versions
FROM ({version_runs_sql("price = price_before AND gap_days <= 2")})
GROUP BY flat_hash, run_no"""

_UNTRACKED_COLUMNS = (
    "link",
    "title",
    "area",
    "address",
    "district",
    "metro_name",
    "metro_min",
    "metro_type",
)
UNTRACKED_CHANGES = f"""
SELECT h.id AS version_id, flat_hash, edit.*
FROM history_flats h JOIN silver_flats s USING (flat_hash, price), LATERAL (VALUES
    {", ".join(f"('{name}', h.{name}::VARCHAR, s.{name}::VARCHAR)" for name in _UNTRACKED_COLUMNS)}
) AS edit (column_name, stored_value, seen_value)
WHERE is_active AND {_FIRST_DAY_FILTER} AND stored_value IS DISTINCT FROM seen_value"""

PRICES_30_DAYS_AGO = """
SELECT snapshot_date, s.flat_hash, s.price, snapshot_date - 30 AS as_of_date, h.id AS version_id, h.price AS past_price,
       IF(h.price > 0, 100 * (s.price::HUGEINT - h.price) / h.price, NULL) AS change_percent
FROM silver_flats s
LEFT JOIN history_flats h
  ON h.flat_hash = s.flat_hash AND snapshot_date - 30 BETWEEN effective_from::DATE AND effective_to::DATE - 1
QUALIFY row_number() OVER (PARTITION BY snapshot_date, s.flat_hash ORDER BY effective_from DESC, h.id DESC) = 1"""

CURRENT_FLATS = """
WITH sightings AS (
    SELECT *, effective_from AS seen FROM history_flats UNION ALL BY NAME SELECT *, parsed_at AS seen FROM silver_flats
)
SELECT flat_hash, link, price, area, district, metro_name, min(seen) OVER flat AS first_seen,
       count(snapshot_date) OVER flat AS snapshots, snapshot_date AS last_snapshot,
       (snapshot_date = max(snapshot_date) OVER ()) IS TRUE AS listed
FROM sightings
WINDOW flat AS (PARTITION BY flat_hash)
QUALIFY row_number() OVER (flat ORDER BY snapshot_date DESC NULLS LAST, effective_from DESC, id DESC) = 1"""

HISTORY_CONTROL_TOTALS = """
SELECT okrug, is_active, count(*) AS versions, count(DISTINCT flat_hash) AS flats,
       sum(price)::DECIMAL(38, 0) AS price_sum, sum(area) AS area_sum, count(*) - count(district) AS null_districts,
       sum(length(concat(title, address, metro_name)))::BIGINT AS text_chars,
       min(effective_from) AS first_from, max(effective_to) AS last_to
FROM history_flats
GROUP BY ALL"""
