-- Sliding 24-hour windows starting on every whole UTC hour, over distinct readings, with the
-- same extremes, gust direction and rain as the trailing 24-hour summary (half-open windows).
WITH obs AS (
  SELECT DISTINCT station_id, dateTime,
    CASE WHEN isnan(outTemp) THEN NULL ELSE outTemp END AS t,
    CASE WHEN isnan(windGust) THEN NULL ELSE windGust END AS g,
    CASE WHEN isnan(windDir) THEN NULL ELSE windDir END AS dir,
    CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain
  FROM archive),
w AS (
  SELECT o.*, date_trunc('hour', make_timestamp(dateTime * 1000000)) - k * INTERVAL 1 HOUR AS window_start
  FROM obs o, (SELECT unnest(range(0, 24)) AS k)),
agg AS (
  SELECT station_id, window_start, max(t) AS mx, min(t) AS mn, max(g) AS mg,
    first(dir ORDER BY g DESC, dateTime) FILTER (WHERE g IS NOT NULL) AS gd,
    CAST(sum(CAST(rain AS DECIMAL(38,18))) AS DOUBLE) AS rain
  FROM w GROUP BY ALL)
SELECT station_id, window_start,
  round_even((mx - 32) * 5 / 9 * 10, 0) / 10 AS max_temp_c,
  round_even((mn - 32) * 5 / 9 * 10, 0) / 10 AS min_temp_c,
  round_even(mg * 1.60934e0 * 10, 0) / 10 AS max_gust_kmh,
  ['N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW']
    [CAST(round_even(gd / 22.5, 0) AS INTEGER) % 16 + 1] AS gust_direction,
  round_even(coalesce(rain, 0) * 25.4 * 10, 0) / 10 AS rain_mm
FROM agg
