WITH obs AS (
  SELECT DISTINCT ON (a.station_id, dateTime) a.station_id, CASE WHEN isnan(outTemp) THEN NULL ELSE outTemp END AS temp, CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain,
    timezone(coalesce(s.tz, 'Australia/Brisbane'), to_timestamp(dateTime))::DATE AS day
  FROM archive a LEFT JOIN stations s USING (station_id)
), days AS (
  SELECT station_id, day, (avg(temp) - 32) * 5 / 9 AS temp, sum(rain) FILTER (rain > 0) AS wet, count(rain) > 0 AS has_rain
  FROM obs GROUP BY ALL
), months AS (
  SELECT station_id, date_trunc('month', day)::DATE AS month, count(temp) AS temp_dates, avg(temp) AS mean_temp_c,
    count(*) FILTER (has_rain) AS rain_dates,
    coalesce(sum(wet), 0) * 25.4 / nullif(count(*) FILTER (has_rain), 0) AS rain_per_day_mm
  FROM days GROUP BY ALL HAVING count(temp) > 0 OR bool_or(has_rain)
)
SELECT station_id, month, temp_dates, mean_temp_c,
  (SELECT avg(o.mean_temp_c) FROM months o
   WHERE o.station_id = m.station_id AND month(o.month) = month(m.month) AND o.month <> m.month) AS normal_temp_c,
  rain_dates, rain_per_day_mm,
  (SELECT avg(o.rain_per_day_mm) FROM months o
   WHERE o.station_id = m.station_id AND month(o.month) = month(m.month) AND o.month <> m.month) AS normal_rain_per_day_mm
FROM months m
