-- Distinct archive rows with NaN measures as null, the instant and the station-local date.
WITH obs AS (
  SELECT DISTINCT a.station_id, a.dateTime, coalesce(s.tz, 'Australia/Brisbane') AS tz,
    CASE WHEN isnan(a.appTemp) THEN NULL ELSE a.appTemp END AS appTemp,
    CASE WHEN isnan(a.barometer) THEN NULL ELSE a.barometer END AS barometer,
    CASE WHEN isnan(a.cloudbase) THEN NULL ELSE a.cloudbase END AS cloudbase,
    CASE WHEN isnan(a.co2) THEN NULL ELSE a.co2 END AS co2,
    CASE WHEN isnan(a.dewpoint) THEN NULL ELSE a.dewpoint END AS dewpoint,
    CASE WHEN isnan(a.heatindex) THEN NULL ELSE a.heatindex END AS heatindex,
    CASE WHEN isnan(a.humidex) THEN NULL ELSE a.humidex END AS humidex,
    CASE WHEN isnan(a.inDewpoint) THEN NULL ELSE a.inDewpoint END AS inDewpoint,
    CASE WHEN isnan(a.inHumidity) THEN NULL ELSE a.inHumidity END AS inHumidity,
    CASE WHEN isnan(a.inTemp) THEN NULL ELSE a.inTemp END AS inTemp,
    CASE WHEN isnan(a.lightning_distance) THEN NULL ELSE a.lightning_distance END AS lightning_distance,
    CASE WHEN isnan(a.lightning_strike_count) THEN NULL ELSE a.lightning_strike_count END AS lightning_strike_count,
    CASE WHEN isnan(a.luminosity) THEN NULL ELSE a.luminosity END AS luminosity,
    CASE WHEN isnan(a.maxSolarRad) THEN NULL ELSE a.maxSolarRad END AS maxSolarRad,
    CASE WHEN isnan(a.outHumidity) THEN NULL ELSE a.outHumidity END AS outHumidity,
    CASE WHEN isnan(a.outTemp) THEN NULL ELSE a.outTemp END AS outTemp,
    CASE WHEN isnan(a.pm10_0) THEN NULL ELSE a.pm10_0 END AS pm10_0,
    CASE WHEN isnan(a.pressure) THEN NULL ELSE a.pressure END AS pressure,
    CASE WHEN isnan(a.rain) THEN NULL ELSE a.rain END AS rain,
    CASE WHEN isnan(a.rainRate) THEN NULL ELSE a.rainRate END AS rainRate,
    CASE WHEN isnan(a.UV) THEN NULL ELSE a.UV END AS UV,
    CASE WHEN isnan(a.windchill) THEN NULL ELSE a.windchill END AS windchill,
    CASE WHEN isnan(a.windDir) THEN NULL ELSE a.windDir END AS windDir,
    CASE WHEN isnan(a.windGust) THEN NULL ELSE a.windGust END AS windGust,
    CASE WHEN isnan(a.windGustDir) THEN NULL ELSE a.windGustDir END AS windGustDir,
    CASE WHEN isnan(a.windrun) THEN NULL ELSE a.windrun END AS windrun,
    CASE WHEN isnan(a.windSpeed) THEN NULL ELSE a.windSpeed END AS windSpeed,
    a.conditions
  FROM archive a LEFT JOIN stations s USING (station_id))
SELECT station_id, dateTime, make_timestamp(dateTime * 1000000) AS ts,
  CAST(timezone(tz, to_timestamp(dateTime)) AS DATE) AS local_date,
  appTemp, barometer, cloudbase, co2, dewpoint, heatindex, humidex, inDewpoint, inHumidity, inTemp, lightning_distance, lightning_strike_count, luminosity, maxSolarRad, outHumidity, outTemp, pm10_0, pressure, rain, rainRate, UV, windchill, windDir, windGust, windGustDir, windrun, windSpeed, conditions
FROM obs
