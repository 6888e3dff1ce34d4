-- Weekly summary of every local Sunday-to-Saturday week holding at least one distinct reading;
-- same fields as the weekly statistics.
WITH docs AS (
  SELECT DISTINCT doc_id, station_id, fetched_at, request_date, payload FROM feed_docs
  WHERE feed = 'sun' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
sun_parsed AS (
  SELECT d.doc_id, d.station_id, d.fetched_at, d.request_date,
    json_extract_string(d.payload, '$.status') AS status,
    try_strptime(CAST(d.request_date AS VARCHAR) || ' ' || json_extract_string(d.payload, '$.results.sunrise'),
                 '%Y-%m-%d %I:%M:%S %p') AS rise_local,
    try_strptime(CAST(d.request_date AS VARCHAR) || ' ' || json_extract_string(d.payload, '$.results.sunset'),
                 '%Y-%m-%d %I:%M:%S %p') AS set_local,
    coalesce(s.tz, 'Australia/Brisbane') AS tz
  FROM docs d LEFT JOIN stations s USING (station_id)),
sun AS (
  SELECT station_id, request_date AS local_date,
    arg_max(timezone(tz, rise_local), (fetched_at, doc_id)) AS sunrise,
    arg_max(timezone(tz, set_local), (fetched_at, doc_id)) AS sunset
  FROM sun_parsed
  WHERE status = 'OK' AND rise_local IS NOT NULL AND set_local IS NOT NULL
  GROUP BY ALL),
obs AS (
  SELECT DISTINCT a.station_id, a.dateTime, coalesce(s.tz, 'Australia/Brisbane') AS tz,
    CASE WHEN isnan(outTemp) THEN NULL ELSE outTemp END AS outTemp,
    CASE WHEN isnan(outHumidity) THEN NULL ELSE outHumidity END AS outHumidity,
    CASE WHEN isnan(barometer) THEN NULL ELSE barometer END AS barometer,
    CASE WHEN isnan(windGust) THEN NULL ELSE windGust END AS windGust,
    CASE WHEN isnan(windSpeed) THEN NULL ELSE windSpeed END AS windSpeed,
    CASE WHEN isnan(windDir) THEN NULL ELSE windDir END AS windDir,
    CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain,
    CASE WHEN isnan(UV) THEN NULL ELSE UV END AS UV,
    CASE WHEN isnan(lightning_strike_count) THEN NULL ELSE lightning_strike_count END AS ls,
    CASE WHEN isnan(pm10_0) THEN NULL ELSE pm10_0 END AS pm
  FROM archive a LEFT JOIN stations s USING (station_id)),
dated AS (
  SELECT o.*, CAST(timezone(tz, to_timestamp(dateTime)) AS DATE) AS local_date FROM obs o),
weekly AS (
  SELECT d.*, CAST(local_date - CAST(dayofweek(local_date) AS INTEGER) AS DATE) AS week_start,
    to_timestamp(d.dateTime) >= sun.sunrise AND to_timestamp(d.dateTime) <= sun.sunset AS daylight
  FROM dated d LEFT JOIN sun USING (station_id, local_date)),
agg AS (
  SELECT station_id, week_start,
    min(outTemp) AS min_t, max(outTemp) AS max_t, CAST(sum(CAST(outTemp AS DECIMAL(38,18))) AS DOUBLE) / count(outTemp) AS avg_t,
    min(outHumidity) AS min_h, max(outHumidity) AS max_h, CAST(sum(CAST(outHumidity AS DECIMAL(38,18))) AS DOUBLE) / count(outHumidity) AS avg_h,
    min(barometer) AS min_p, max(barometer) AS max_p, CAST(sum(CAST(barometer AS DECIMAL(38,18))) AS DOUBLE) / count(barometer) AS avg_p,
    max(windGust) AS max_g, CAST(sum(CAST(windSpeed AS DECIMAL(38,18))) AS DOUBLE) / count(windSpeed) AS avg_ws,
    first(windDir ORDER BY windGust DESC, dateTime) FILTER (WHERE windGust IS NOT NULL) AS gust_dir,
    CAST(sum(CAST(rain AS DECIMAL(38,18))) AS DOUBLE) AS rain, max(UV) AS max_uv,
    CAST(sum(CAST(UV AS DECIMAL(38,18))) FILTER (WHERE daylight) AS DOUBLE) / count(UV) FILTER (WHERE daylight) AS day_uv, CAST(sum(CAST(UV AS DECIMAL(38,18))) AS DOUBLE) / count(UV) AS all_uv,
    max(ls) AS max_ls, sum(ls) AS sum_ls, max(pm) AS max_pm, CAST(sum(CAST(pm AS DECIMAL(38,18))) AS DOUBLE) / count(pm) AS avg_pm
  FROM weekly GROUP BY ALL),
cal AS (SELECT station_id, week_start FROM agg)
SELECT c.station_id, c.week_start, CAST(c.week_start + 6 AS DATE) AS week_end,
  round_even((min_t - 32) * 5 / 9 * 10, 0) / 10 AS min_temp,
  round_even((max_t - 32) * 5 / 9 * 10, 0) / 10 AS max_temp,
  round_even((avg_t - 32) * 5 / 9 * 10, 0) / 10 AS avg_temp,
  CAST(trunc(min_h) AS BIGINT) AS min_humidity, CAST(trunc(max_h) AS BIGINT) AS max_humidity,
  round_even(avg_h * 10, 0) / 10 AS avg_humidity,
  round_even(min_p * 33.8639e0 * 10, 0) / 10 AS min_pressure,
  round_even(max_p * 33.8639e0 * 10, 0) / 10 AS max_pressure,
  round_even(avg_p * 33.8639e0 * 10, 0) / 10 AS avg_pressure,
  round_even(max_g * 1.60934e0 * 10, 0) / 10 AS max_wind_gust,
  round_even(avg_ws * 1.60934e0 * 10, 0) / 10 AS avg_wind_speed,
  ['N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW']
    [CAST(round_even(gust_dir / 22.5, 0) AS INTEGER) % 16 + 1] AS max_wind_gust_direction,
  round_even(coalesce(rain, 0) * 25.4 * 10, 0) / 10 AS total_rainfall,
  CAST(trunc(max_uv) AS BIGINT) AS max_uv,
  CAST(round_even(coalesce(day_uv, all_uv), 0) AS BIGINT) AS avg_uv,
  CAST(trunc(coalesce(max_ls, 0)) AS BIGINT) AS max_lightning_strikes,
  CAST(trunc(coalesce(sum_ls, 0)) AS BIGINT) AS total_lightning_strikes,
  CAST(trunc(max_pm) AS BIGINT) AS max_pm10,
  round_even(avg_pm * 10, 0) / 10 AS avg_pm10

FROM cal c LEFT JOIN agg USING (station_id, week_start)
