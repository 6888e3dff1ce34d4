-- Positive rain per station and station-local date, with the last wet instant.
WITH obs AS (
  SELECT DISTINCT a.station_id, a.dateTime, CASE WHEN isnan(a.rain) THEN NULL ELSE a.rain END AS rain,
    coalesce(s.tz, 'Australia/Brisbane') AS tz
  FROM archive a LEFT JOIN stations s USING (station_id))
SELECT station_id, CAST(timezone(tz, to_timestamp(dateTime)) AS DATE) AS local_date,
  CAST(sum(CAST(rain AS DECIMAL(38,18))) AS DOUBLE) * 25.4 AS rain_mm, make_timestamp(max(dateTime) * 1000000) AS last_wet
FROM obs WHERE rain > 0
GROUP BY ALL
