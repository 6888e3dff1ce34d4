-- Stretches of over 300 seconds without a reading, up to 2025-01-01 UTC.
WITH obs AS (
  SELECT DISTINCT station_id, dateTime FROM archive WHERE dateTime <= 1735689600),
gaps AS (
  SELECT station_id, dateTime AS last, lead(dateTime) OVER (PARTITION BY station_id ORDER BY dateTime) AS next FROM obs)
SELECT station_id, to_timestamp(last) AS last_reading, to_timestamp(next) AS resumed_at,
  coalesce(next, 1735689600) - last AS silent_s,
  (coalesce(next, 1735689600) - last - 1) // 300 AS missed_readings
FROM gaps WHERE coalesce(next, 1735689600) - last > 300
