-- Trailing 24-hour extremes, peak gust with that row's 16-point direction, and rain.
WITH ids AS (SELECT station_id FROM stations UNION SELECT station_id FROM archive),
obs AS (
  SELECT DISTINCT station_id, dateTime,
    CASE WHEN isnan(outTemp) THEN NULL ELSE outTemp END AS outTemp,
    CASE WHEN isnan(windGust) THEN NULL ELSE windGust END AS windGust,
    CASE WHEN isnan(windDir) THEN NULL ELSE windDir END AS windDir,
    CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain
  FROM archive WHERE dateTime BETWEEN 1735689600 - 86400 AND 1735689600),
agg AS (
  SELECT station_id, max(outTemp) AS mx, min(outTemp) AS mn, max(windGust) AS g,
    first(windDir ORDER BY windGust DESC, dateTime) FILTER (WHERE windGust IS NOT NULL) AS dir,
    CAST(sum(CAST(rain AS DECIMAL(38,18))) AS DOUBLE) AS rain
  FROM obs GROUP BY station_id)
SELECT ids.station_id,
  round_even((mx - 32) * 5 / 9 * 10, 0) / 10 AS max_temp_c,
  round_even((mn - 32) * 5 / 9 * 10, 0) / 10 AS min_temp_c,
  round_even(g * 1.60934e0 * 10, 0) / 10 AS max_gust_kmh,
  ['N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW']
    [CAST(round_even(dir / 22.5, 0) AS INTEGER) % 16 + 1] AS gust_direction,
  round_even(coalesce(rain, 0) * 25.4 * 10, 0) / 10 AS rain_mm
FROM ids LEFT JOIN agg USING (station_id)
