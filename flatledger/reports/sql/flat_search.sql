-- Flats in the chosen okrugs, within a budget and a short walk from a station.
SELECT snapshot_date, flat_hash, link, okrug, district, rooms_count, area, price, metro_name, metro_min
FROM {flats}
WHERE snapshot_date BETWEEN :first_day AND :last_day
  AND array_contains(:okrugs, okrug)
  AND rooms_count BETWEEN :min_rooms AND :max_rooms
  AND price <= :max_price
  AND metro_type = 'walk'
  AND metro_min <= :max_walk_minutes
