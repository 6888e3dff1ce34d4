-- Circular mean bearing of non-null wind directions per station and local date, 16-point label.
WITH obs AS (
  SELECT DISTINCT a.station_id, a.dateTime, coalesce(s.tz, 'Australia/Brisbane') AS tz, a.windDir AS w
  FROM archive a LEFT JOIN stations s USING (station_id)
  WHERE a.windDir IS NOT NULL AND NOT isnan(a.windDir)),
agg AS (
  SELECT station_id, CAST(timezone(tz, to_timestamp(dateTime)) AS DATE) AS local_date,
    avg(sin(radians(w))) AS s, avg(cos(radians(w))) AS c
  FROM obs GROUP BY ALL),
b AS (
  SELECT station_id, local_date,
    CASE WHEN s = 0 AND c = 0 THEN NULL
         ELSE degrees(atan2(s, c)) - 360 * floor(degrees(atan2(s, c)) / 360) END AS mean_dir
  FROM agg)
SELECT station_id, local_date, mean_dir,
  ['N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW']
    [CAST(round_even(mean_dir / 22.5, 0) AS INTEGER) % 16 + 1] AS label
FROM b
