-- Most strikes in [t - 86400, t] over all readings t of a station, the earliest on ties.
WITH obs AS (
  SELECT DISTINCT station_id, dateTime,
    CASE WHEN isnan(lightning_strike_count) THEN NULL ELSE lightning_strike_count END AS n
  FROM archive),
totals AS (
  SELECT station_id, dateTime, sum(n) OVER (
    PARTITION BY station_id ORDER BY dateTime RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW) AS total
  FROM obs),
best AS (
  SELECT * FROM totals WHERE total > 0
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY total DESC, dateTime) = 1)
SELECT b.station_id, CAST(trunc(total) AS BIGINT) AS strikes, to_timestamp(dateTime) AS ended_at,
  CAST(timezone(coalesce(tz, 'Australia/Brisbane'), to_timestamp(dateTime)) AS DATE) AS record_date
FROM best b LEFT JOIN stations s USING (station_id)
