-- Newest reading at or before as_of per station carrying dew point, heat index and wind chill.
WITH obs AS (
  SELECT DISTINCT station_id, dateTime,
    CASE WHEN isnan(outTemp) THEN NULL ELSE outTemp END AS t,
    CASE WHEN isnan(dewpoint) THEN NULL ELSE dewpoint END AS dp,
    CASE WHEN isnan(heatindex) THEN NULL ELSE heatindex END AS hi,
    CASE WHEN isnan(windchill) THEN NULL ELSE windchill END AS wc,
    CASE WHEN isnan(outHumidity) THEN NULL ELSE outHumidity END AS h,
    CASE WHEN isnan(windSpeed) THEN NULL ELSE windSpeed END AS ws
  FROM archive WHERE dateTime <= 1735689600),
latest AS (
  SELECT station_id, arg_max(struct_pack(dateTime, t, dp, hi, wc, h, ws), dateTime) AS r
  FROM obs WHERE dp IS NOT NULL AND hi IS NOT NULL AND wc IS NOT NULL GROUP BY station_id),
c AS (
  SELECT station_id, r.dateTime AS dt,
    round_even((r.t - 32) * 5 / 9 * 10, 0) / 10 AS temp_c,
    round_even((r.dp - 32) * 5 / 9 * 10, 0) / 10 AS dewpoint_c,
    round_even((r.hi - 32) * 5 / 9 * 10, 0) / 10 AS heat_index_c,
    round_even((r.wc - 32) * 5 / 9 * 10, 0) / 10 AS wind_chill_c,
    r.h AS humidity, round_even(r.ws * 1.60934e0 * 10, 0) / 10 AS wind_kmh
  FROM latest),
f AS (
  SELECT *, CASE WHEN temp_c IS NULL THEN NULL WHEN heat_index_c > temp_c THEN heat_index_c
                 WHEN wind_chill_c < temp_c THEN wind_chill_c ELSE temp_c END AS feels_like_c
  FROM c)
SELECT station_id, make_timestamp(dt * 1000000) AS reading_time, temp_c, dewpoint_c, heat_index_c,
  wind_chill_c, humidity, wind_kmh, feels_like_c,
  CASE WHEN feels_like_c IS NULL THEN NULL WHEN feels_like_c < 6 THEN 'Freezing'
       WHEN feels_like_c < 15 THEN 'Cold' WHEN feels_like_c < 20 THEN 'Chilly'
       WHEN feels_like_c < 26 THEN 'Perfect' WHEN feels_like_c < 31 THEN 'Warm'
       WHEN feels_like_c < 36 THEN 'Hot' ELSE 'Boiling' END AS comfort
FROM f
