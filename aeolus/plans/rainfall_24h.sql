-- Rain in mm over [as_of - 1 day, as_of] per known station, half-even at 2 places.
WITH ids AS (SELECT station_id FROM stations UNION SELECT station_id FROM archive),
obs AS (
  SELECT DISTINCT station_id, dateTime, CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain
  FROM archive WHERE dateTime BETWEEN 1735689600 - 86400 AND 1735689600)
SELECT ids.station_id, round_even(coalesce(CAST(sum(CAST(obs.rain AS DECIMAL(38,18))) AS DOUBLE), 0) * 25.4 * 100, 0) / 100 AS rain_24h_mm
FROM ids LEFT JOIN obs USING (station_id)
GROUP BY ids.station_id
