-- Current-conditions card per station from its newest reading in [as_of - 1 day, as_of - 300 s].
WITH obs AS (
  SELECT DISTINCT station_id, dateTime,
    CASE WHEN isnan(outTemp) THEN NULL ELSE outTemp END AS t,
    CASE WHEN isnan(outHumidity) THEN NULL ELSE outHumidity END AS h,
    CASE WHEN isnan(windSpeed) THEN NULL ELSE windSpeed END AS ws,
    CASE WHEN isnan(windDir) THEN NULL ELSE windDir END AS wd,
    CASE WHEN isnan(UV) THEN NULL ELSE UV END AS uv,
    CASE WHEN isnan(lightning_strike_count) THEN NULL ELSE lightning_strike_count END AS ls,
    CASE WHEN isnan(lightning_distance) THEN NULL ELSE lightning_distance END AS ld,
    CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain
  FROM archive WHERE dateTime BETWEEN 1735689600 - 86400 AND 1735689600),
card AS (
  SELECT station_id, arg_max(struct_pack(dateTime, t, h, ws, wd, uv, ls, ld), dateTime) AS r,
    arg_max(t, dateTime) FILTER (WHERE t IS NOT NULL) AS last_t
  FROM obs WHERE dateTime <= 1735689600 - 300 GROUP BY station_id),
rain AS (SELECT station_id, CAST(sum(CAST(rain AS DECIMAL(38,18))) AS DOUBLE) AS rain FROM obs GROUP BY station_id),
f AS (
  SELECT card.*, rain.rain, CAST(coalesce(trunc(r.ls), 0) AS BIGINT) AS strikes,
    CAST(coalesce(floor(r.uv + 0.5), 0) AS BIGINT) AS uv_index
  FROM card LEFT JOIN rain USING (station_id))
SELECT station_id, make_timestamp(r.dateTime * 1000000) AS newest_time,
  coalesce((r.t - 32) * 5 / 9, 0) AS out_temp_c, coalesce(r.h, 0) AS humidity,
  coalesce(r.ws * 1.60934e0, 0) AS wind_kmh,
  ['N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW']
    [CAST(floor(r.wd / 22.5 + 0.5) AS INTEGER) % 16 + 1] AS wind_label,
  uv_index,
  CASE WHEN uv_index <= 2 THEN 'Low' WHEN uv_index <= 5 THEN 'Moderate' WHEN uv_index <= 7 THEN 'High'
       WHEN uv_index <= 10 THEN 'Very High' ELSE 'Extreme' END AS uv_risk,
  strikes,
  CASE WHEN strikes >= 1 THEN r.ld * 1.60934e0 END AS lightning_km,
  (last_t - 32) * 5 / 9 AS last_out_temp_c,
  round_even(coalesce(rain, 0) * 25.4 * 100, 0) / 100 AS rain_24h_mm
FROM f
