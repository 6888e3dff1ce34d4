-- Highest UV index per station and local date, its minutes to sunburn, and the span above low risk.
WITH obs AS (
  SELECT DISTINCT station_id, dateTime, CAST(floor(UV + 0.5) AS BIGINT) AS i
  FROM archive WHERE UV IS NOT NULL AND NOT isnan(UV)),
dated AS (
  SELECT o.*, CAST(timezone(coalesce(tz, 'Australia/Brisbane'), to_timestamp(dateTime)) AS DATE) AS local_date
  FROM obs o LEFT JOIN stations s USING (station_id)),
days AS (
  SELECT station_id, local_date, max(i) AS m, min(dateTime) FILTER (i > 2) AS lo, max(dateTime) FILTER (i > 2) AS hi
  FROM dated GROUP BY ALL),
peaks AS (
  SELECT station_id, local_date, min(dateTime) AS peak
  FROM dated JOIN days USING (station_id, local_date) WHERE i = m GROUP BY ALL)
SELECT station_id, local_date, m AS max_uv_index, to_timestamp(peak) AS max_uv_at,
  CASE WHEN m <= 2 THEN 'Low' WHEN m <= 5 THEN 'Moderate' WHEN m <= 7 THEN 'High'
       WHEN m <= 10 THEN 'Very High' ELSE 'Extreme' END AS uv_risk,
  CASE WHEN m <= 2 THEN 60 WHEN m <= 5 THEN 30 WHEN m <= 7 THEN 15 WHEN m <= 10 THEN 10 END AS burn_min_minutes,
  CASE WHEN m <= 2 THEN NULL WHEN m <= 5 THEN 45 WHEN m <= 7 THEN 25 WHEN m <= 10 THEN 15 ELSE 10 END AS burn_max_minutes,
  to_timestamp(lo) AS risk_from, to_timestamp(hi) AS risk_until
FROM days JOIN peaks USING (station_id, local_date)
