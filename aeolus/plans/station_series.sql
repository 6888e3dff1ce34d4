-- Chart arrays for the 24h period ending 300 s before as_of: local times and sixteen converted
-- measures per station, time ordered, nulls kept in position.
WITH obs AS (
  SELECT DISTINCT a.station_id, a.dateTime, coalesce(s.tz, 'Australia/Brisbane') AS tz,
    CASE WHEN isnan(inTemp) THEN NULL ELSE inTemp END AS inTemp,
    CASE WHEN isnan(outTemp) THEN NULL ELSE outTemp END AS outTemp,
    CASE WHEN isnan(heatindex) THEN NULL ELSE heatindex END AS heatindex,
    CASE WHEN isnan(windchill) THEN NULL ELSE windchill END AS windchill,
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
  FROM archive a LEFT JOIN stations s USING (station_id)
  WHERE a.dateTime BETWEEN 1735689600 - 86400 AND 1735689600 - 300)
SELECT station_id, '24h' AS period,
  list(strftime(timezone(tz, to_timestamp(dateTime)), '%Y-%m-%d %H:%M:%S') ORDER BY dateTime) AS times,
  list(round_even((inTemp - 32) * 5 / 9 * 100, 0) / 100 ORDER BY dateTime) AS in_temp,
  list(round_even((outTemp - 32) * 5 / 9 * 100, 0) / 100 ORDER BY dateTime) AS out_temp,
  list(round_even((heatindex - 32) * 5 / 9 * 100, 0) / 100 ORDER BY dateTime) AS heat_index,
  list(round_even((windchill - 32) * 5 / 9 * 100, 0) / 100 ORDER BY dateTime) AS wind_chill,
  list(round_even(barometer * 33.8639e0 * 100, 0) / 100 ORDER BY dateTime) AS barometer,
  list(round_even(ld * 1.60934e0 * 100, 0) / 100 ORDER BY dateTime) AS lightning_distance,
  list(round_even(uv, 0) ORDER BY dateTime) AS uv,
  list(round_even(cloudbase * 0.3048e0, 0) ORDER BY dateTime) AS cloudbase,
  list(inHumidity ORDER BY dateTime) AS in_humidity,
  list(outHumidity ORDER BY dateTime) AS out_humidity,
  list(rain * 25.4 ORDER BY dateTime) AS rain,
  list(windSpeed * 1.60934e0 ORDER BY dateTime) AS wind_speed,
  list(windGust * 1.60934e0 ORDER BY dateTime) AS wind_gust,
  list(windDir ORDER BY dateTime) AS wind_dir,
  list(ls ORDER BY dateTime) AS lightning_strikes,
  list(luminosity / 1000 ORDER BY dateTime) AS luminosity
FROM obs GROUP BY station_id
