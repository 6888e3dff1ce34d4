-- Dated all-time records per station over distinct readings; ties go to the earliest reading.
WITH obs AS (
  SELECT DISTINCT a.station_id, a.dateTime, coalesce(s.tz, 'Australia/Brisbane') AS tz,
    CASE WHEN isnan(outTemp) THEN NULL ELSE outTemp END AS t,
    CASE WHEN isnan(outHumidity) THEN NULL ELSE outHumidity END AS h,
    CASE WHEN isnan(windGust) THEN NULL ELSE windGust END AS g,
    CASE WHEN isnan(windDir) THEN NULL ELSE windDir END AS dir,
    CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain,
    CASE WHEN isnan(UV) THEN NULL ELSE UV END AS uv,
    CASE WHEN isnan(pm10_0) THEN NULL ELSE pm10_0 END AS pm,
    CASE WHEN isnan(lightning_strike_count) THEN NULL ELSE lightning_strike_count END AS ls
  FROM archive a LEFT JOIN stations s USING (station_id)),
dated AS (SELECT *, CAST(timezone(tz, to_timestamp(dateTime)) AS DATE) AS d FROM obs),
daily AS (
  SELECT station_id, d, CAST(sum(CAST(rain AS DECIMAL(38,18))) AS DOUBLE) * 25.4 AS mm
  FROM dated WHERE rain > 0 GROUP BY ALL),
wet AS (
  SELECT station_id, first(mm ORDER BY mm DESC, d) AS mm, first(d ORDER BY mm DESC, d) AS d
  FROM daily GROUP BY station_id),
rec AS (
  SELECT station_id,
    first(d ORDER BY dateTime) AS first_date,
    first(t ORDER BY t DESC, dateTime) FILTER (WHERE t IS NOT NULL) AS max_t,
    first(d ORDER BY t DESC, dateTime) FILTER (WHERE t IS NOT NULL) AS max_t_d,
    first(t ORDER BY t ASC, dateTime) FILTER (WHERE t IS NOT NULL) AS min_t,
    first(d ORDER BY t ASC, dateTime) FILTER (WHERE t IS NOT NULL) AS min_t_d,
    first(h ORDER BY h DESC, dateTime) FILTER (WHERE h IS NOT NULL) AS max_h,
    first(t ORDER BY h DESC, dateTime) FILTER (WHERE h IS NOT NULL) AS max_h_t,
    first(d ORDER BY h DESC, dateTime) FILTER (WHERE h IS NOT NULL) AS max_h_d,
    first(g ORDER BY g DESC, dateTime) FILTER (WHERE g IS NOT NULL) AS max_g,
    first(dir ORDER BY g DESC, dateTime) FILTER (WHERE g IS NOT NULL) AS max_g_dir,
    first(d ORDER BY g DESC, dateTime) FILTER (WHERE g IS NOT NULL) AS max_g_d,
    first(uv ORDER BY uv DESC, dateTime) FILTER (WHERE uv IS NOT NULL) AS max_uv,
    first(d ORDER BY uv DESC, dateTime) FILTER (WHERE uv IS NOT NULL) AS max_uv_d,
    first(pm ORDER BY pm DESC, dateTime) FILTER (WHERE pm IS NOT NULL) AS max_pm,
    first(d ORDER BY pm DESC, dateTime) FILTER (WHERE pm IS NOT NULL) AS max_pm_d,
    first(ls ORDER BY ls DESC, dateTime) FILTER (WHERE ls > 0) AS max_ls,
    first(d ORDER BY ls DESC, dateTime) FILTER (WHERE ls > 0) AS max_ls_d
  FROM dated GROUP BY station_id),
f AS (
  SELECT rec.*, wet.mm AS wet_mm, wet.d AS wet_d,
    CAST(trunc(max_uv) AS BIGINT) AS uv_i, CAST(trunc(max_pm) AS BIGINT) AS pm_i
  FROM rec LEFT JOIN wet USING (station_id))
SELECT station_id, first_date,
  round_even((max_t - 32) * 5 / 9 * 10, 0) / 10 AS max_temp, max_t_d AS max_temp_date,
  round_even((min_t - 32) * 5 / 9 * 10, 0) / 10 AS min_temp, min_t_d AS min_temp_date,
  CAST(trunc(max_h) AS BIGINT) AS max_humidity,
  round_even((max_h_t - 32) * 5 / 9 * 10, 0) / 10 AS max_humidity_temp, max_h_d AS max_humidity_date,
  round_even(max_g * 1.60934e0 * 10, 0) / 10 AS max_gust,
  ['N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW']
    [CAST(round_even(max_g_dir / 22.5, 0) AS INTEGER) % 16 + 1] AS max_gust_direction,
  max_g_d AS max_gust_date,
  round_even(wet_mm * 10, 0) / 10 AS wettest_day_rain, wet_d AS wettest_day,
  uv_i AS max_uv,
  CASE WHEN uv_i IS NULL THEN NULL WHEN uv_i <= 2 THEN 'Low' WHEN uv_i <= 5 THEN 'Moderate'
       WHEN uv_i <= 7 THEN 'High' WHEN uv_i <= 10 THEN 'Very High' ELSE 'Extreme' END AS max_uv_risk,
  max_uv_d AS max_uv_date,
  pm_i AS max_pm10,
  CASE WHEN pm_i IS NULL THEN NULL WHEN pm_i < 0 THEN 'Unknown' WHEN pm_i <= 12 THEN 'Good'
       WHEN pm_i <= 35.4 THEN 'Moderate' WHEN pm_i <= 55.4 THEN 'Poor' WHEN pm_i <= 150.4 THEN 'Unhealthy'
       WHEN pm_i <= 250.4 THEN 'Severe' ELSE 'Hazardous' END AS max_pm10_rating,
  max_pm_d AS max_pm10_date,
  CAST(trunc(max_ls) AS BIGINT) AS max_strikes, max_ls_d AS max_strikes_date
FROM f
