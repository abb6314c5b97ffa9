"""DuckDB reference SQL for the model queries that do not require training."""

_FEATURES = """
       flat_hash, round(f.price::DOUBLE / f.area::DOUBLE) AS price_per_meter, is_apartament, is_studio,
       CAST(f.area AS DOUBLE) AS area, rooms_count, floor, total_floors, floor = 1 AS is_first_floor,
       floor = total_floors AS is_last_floor, is_new_moscow, okrug, district,
       f.metro_min::BIGINT * IF(metro_type = 'walk', 1, 5) AS metro_min, floor / nullif(total_floors, 0) AS rel_floor,
       f.area::DOUBLE / nullif(rooms_count::BIGINT + 1, 0) AS area_per_room, total_floors > 18 AS is_high_rise"""
_ELIGIBLE_FLAT_FILTER = "f.metro_min IS NOT NULL AND f.area > 0"

TRAINING_SET = f"""
SELECT {_FEATURES}
FROM history_flats f WHERE {_ELIGIBLE_FLAT_FILTER}
QUALIFY (effective_to, effective_from, id) = max((effective_to, effective_from, id)) OVER (PARTITION BY flat_hash)"""

SPLIT = f"""
SELECT flat_hash, price_per_meter, IF(flat_hash < 'cd', 'train', 'test') AS split,
       IF(split = 'train', 1 + (flat_hash >= '44')::INT + (flat_hash >= '88')::INT, NULL) AS fold
FROM ({TRAINING_SET})"""

_BOOLEAN_FEATURES = (
    "is_apartament",
    "is_studio",
    "is_new_moscow",
    "is_first_floor",
    "is_last_floor",
    "is_high_rise",
)
TARGET_ENCODING = f"""
WITH flats AS (SELECT *, flat_hash < 'cd' AS learns FROM ({TRAINING_SET}))
SELECT feature, coalesce(shown, 'None') AS category, count(*) FILTER (learns) AS train_rows,
       count(*) FILTER (NOT learns) AS test_rows,
       (coalesce(sum(price_per_meter) FILTER (learns), 0) + (SELECT avg(price_per_meter) FROM flats WHERE learns))
           / (count(*) FILTER (learns) + 1) AS encoded
FROM flats, LATERAL (VALUES
    ('okrug', okrug), ('district', district), {", ".join(f"('{feature}', IF({feature}, 'True', 'False'))" for feature in _BOOLEAN_FEATURES)}
) AS categories (feature, shown)
GROUP BY feature, category"""

BASELINE_METRICS = f"""
WITH flats AS ({TRAINING_SET}), training AS (FROM flats WHERE flat_hash < 'cd'), errors AS (
    SELECT okrug, price_per_meter, coalesce(
               (SELECT avg(price_per_meter) FROM training t
                WHERE t.okrug = f.okrug AND t.district IS NOT DISTINCT FROM f.district),
               (SELECT avg(price_per_meter) FROM training)) - price_per_meter AS miss
    FROM flats f WHERE flat_hash >= 'cd'
)
SELECT IF(okrug IS NULL, 'all', 'okrug') AS level, okrug, count(*) AS test_rows, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse, avg(100 * abs(miss / nullif(price_per_meter, 0))) AS mape,
       (mae <= 150000 AND mape <= 20) IS TRUE AS passed
FROM errors
GROUP BY ROLLUP (okrug)
HAVING count(miss) > 0"""

FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT *, false AS is_new FROM ({TRAINING_SET})
    UNION ALL
    SELECT {_FEATURES}, true
    FROM silver_flats f WHERE {_ELIGIBLE_FLAT_FILTER} AND snapshot_date = (SELECT max(snapshot_date) FROM silver_flats)
), counted AS (
    SELECT feature, count(*) FILTER (NOT is_new) AS old, count(*) FILTER (is_new) AS new
    FROM sides, LATERAL (VALUES
        ('okrug', okrug), ('district', district), ('rooms_count', rooms_count::VARCHAR),
        ('is_apartament', is_apartament::VARCHAR), ('is_high_rise', is_high_rise::VARCHAR),
        ('area', floor(area / 10)::VARCHAR), ('metro_min', floor(metro_min / 5)::VARCHAR),
        ('price_per_meter', floor(price_per_meter / 50000)::HUGEINT::VARCHAR)
    ) AS binned (feature, bin)
    GROUP BY feature, bin
), shares AS (
    SELECT *, (old + 0.5) / (sum(old) OVER bins + 0.5 * count(*) OVER bins) AS old_share,
           (new + 0.5) / (sum(new) OVER bins + 0.5 * count(*) OVER bins) AS new_share
    FROM counted WINDOW bins AS (PARTITION BY feature)
)
SELECT feature, coalesce(sum(old), 0)::BIGINT AS old_rows, coalesce(sum(new), 0)::BIGINT AS new_rows,
       count(old) AS bins,
       coalesce(sum((new_share - old_share) * ln(new_share / old_share)), 0) AS psi, psi > 0.2 AS drifted
FROM (SELECT unnest(['okrug', 'district', 'rooms_count', 'is_apartament', 'is_high_rise', 'area', 'metro_min',
                     'price_per_meter']) AS feature)
LEFT JOIN shares USING (feature)
GROUP BY feature"""
