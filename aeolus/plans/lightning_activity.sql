-- Readings with at least one strike: truncated count and distance in km at 2 places.
WITH obs AS (
  SELECT DISTINCT station_id, dateTime,
    CASE WHEN isnan(lightning_strike_count) THEN NULL ELSE lightning_strike_count END AS n,
    CASE WHEN isnan(lightning_distance) THEN NULL ELSE lightning_distance END AS d
  FROM archive)
SELECT station_id, dateTime, CAST(trunc(n) AS BIGINT) AS strikes,
  round_even(d * 1.60934e0 * 100, 0) / 100 AS distance_km
FROM obs WHERE n >= 1
