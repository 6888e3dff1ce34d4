-- Every distinct reading converted and rounded as the chart series, with feels-like, comfort and
-- UV risk (from floor(UV + 0.5)).
WITH obs AS (
  SELECT DISTINCT station_id, dateTime,
    CASE WHEN isnan(inTemp) THEN NULL ELSE inTemp END AS inTemp,
    CASE WHEN isnan(outTemp) THEN NULL ELSE outTemp END AS outTemp,
    CASE WHEN isnan(heatindex) THEN NULL ELSE heatindex END AS heatindex,
    CASE WHEN isnan(windchill) THEN NULL ELSE windchill END AS windchill,
    CASE WHEN isnan(dewpoint) THEN NULL ELSE dewpoint END AS dewpoint,
    CASE WHEN isnan(barometer) THEN NULL ELSE barometer END AS barometer,
    CASE WHEN isnan(lightning_distance) THEN NULL ELSE lightning_distance END AS ld,
    CASE WHEN isnan(UV) THEN NULL ELSE UV END AS uv,
    CASE WHEN isnan(cloudbase) THEN NULL ELSE cloudbase END AS cloudbase,
    CASE WHEN isnan(inHumidity) THEN NULL ELSE inHumidity END AS inHumidity,
    CASE WHEN isnan(outHumidity) THEN NULL ELSE outHumidity END AS outHumidity,
    CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain,
    CASE WHEN isnan(windSpeed) THEN NULL ELSE windSpeed END AS windSpeed,
    CASE WHEN isnan(windGust) THEN NULL ELSE windGust END AS windGust,
    CASE WHEN isnan(windDir) THEN NULL ELSE windDir END AS windDir,
    CASE WHEN isnan(lightning_strike_count) THEN NULL ELSE lightning_strike_count END AS ls,
    CASE WHEN isnan(luminosity) THEN NULL ELSE luminosity END AS luminosity
  FROM archive),
c AS (
  SELECT *,
    round_even((outTemp - 32) * 5 / 9 * 10, 0) / 10 AS t1,
    round_even((heatindex - 32) * 5 / 9 * 10, 0) / 10 AS h1,
    round_even((windchill - 32) * 5 / 9 * 10, 0) / 10 AS w1,
    dewpoint IS NOT NULL AND heatindex IS NOT NULL AND windchill IS NOT NULL AS inputs
  FROM obs),
f AS (
  SELECT *, CASE WHEN t1 IS NULL THEN NULL WHEN h1 > t1 THEN h1 WHEN w1 < t1 THEN w1 ELSE t1 END AS fl,
    floor(uv + 0.5) AS uvi
  FROM c)
SELECT station_id, dateTime, make_timestamp(dateTime * 1000000) AS ts,
  round_even((inTemp - 32) * 5 / 9 * 100, 0) / 100 AS in_temp,
  round_even((outTemp - 32) * 5 / 9 * 100, 0) / 100 AS out_temp,
  round_even((heatindex - 32) * 5 / 9 * 100, 0) / 100 AS heat_index,
  round_even((windchill - 32) * 5 / 9 * 100, 0) / 100 AS wind_chill,
  round_even(barometer * 33.8639e0 * 100, 0) / 100 AS barometer,
  round_even(ld * 1.60934e0 * 100, 0) / 100 AS lightning_distance,
  round_even(uv, 0) AS uv, round_even(cloudbase * 0.3048e0, 0) AS cloudbase,
  inHumidity AS in_humidity, outHumidity AS out_humidity, rain * 25.4 AS rain,
  windSpeed * 1.60934e0 AS wind_speed, windGust * 1.60934e0 AS wind_gust, windDir AS wind_dir,
  ls AS lightning_strikes, luminosity / 1000 AS luminosity,
  CASE WHEN inputs THEN fl END AS feels_like_c,
  CASE WHEN NOT inputs OR fl IS NULL THEN NULL WHEN fl < 6 THEN 'Freezing' WHEN fl < 15 THEN 'Cold'
       WHEN fl < 20 THEN 'Chilly' WHEN fl < 26 THEN 'Perfect' WHEN fl < 31 THEN 'Warm'
       WHEN fl < 36 THEN 'Hot' ELSE 'Boiling' END AS comfort,
  CASE WHEN uvi IS NULL THEN NULL WHEN uvi <= 2 THEN 'Low' WHEN uvi <= 5 THEN 'Moderate'
       WHEN uvi <= 7 THEN 'High' WHEN uvi <= 10 THEN 'Very High' ELSE 'Extreme' END AS uv_risk
FROM f
