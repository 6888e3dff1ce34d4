-- The wettest local date per station (k = 1), rain rounded half-even at 1 place.
WITH obs AS (
  SELECT DISTINCT a.station_id, a.dateTime, CASE WHEN isnan(a.rain) THEN NULL ELSE a.rain END AS rain,
    coalesce(s.tz, 'Australia/Brisbane') AS tz
  FROM archive a LEFT JOIN stations s USING (station_id)),
daily AS (
  SELECT station_id, CAST(timezone(tz, to_timestamp(dateTime)) AS DATE) AS local_date,
    CAST(sum(CAST(rain AS DECIMAL(38,18))) AS DOUBLE) * 25.4 AS rain_mm
  FROM obs WHERE rain > 0 GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY rain_mm DESC, local_date) AS rank
  FROM daily)
SELECT station_id, CAST(rank AS INTEGER) AS rank, local_date, round_even(rain_mm * 10, 0) / 10 AS rain_mm
FROM ranked WHERE rank <= 1
