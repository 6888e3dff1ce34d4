-- The nineteen forecasting features per distinct reading: row-count changes and rolling figures
-- per station in time order, UTC calendar terms, condition one-hots, then forward fill and drop.
WITH obs AS (
  SELECT DISTINCT station_id, dateTime,
    CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
    CASE WHEN isnan(outTemp) THEN NULL ELSE outTemp END AS outTemp,
    CASE WHEN isnan(outHumidity) THEN NULL ELSE outHumidity END AS outHumidity,
    CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain,
    CASE WHEN isnan(windSpeed) THEN NULL ELSE windSpeed END AS windSpeed,
    CASE WHEN isnan(lightning_strike_count) THEN NULL ELSE lightning_strike_count END AS ls,
    CASE WHEN isnan(lightning_distance) THEN NULL ELSE lightning_distance END AS ld,
    conditions AS c
  FROM archive),
raw AS (
  SELECT station_id, dateTime, pressure, outTemp, outHumidity,
    pressure - lag(pressure, 12) OVER w AS pressure_change,
    outTemp - lag(outTemp, 12) OVER w AS temp_change,
    outHumidity - lag(outHumidity, 12) OVER w AS humidity_change,
    CASE WHEN count(rain) OVER r = 12 THEN sum(rain) OVER r END AS rolling_rain,
    CASE WHEN count(windSpeed) OVER r = 12 THEN avg(windSpeed) OVER r END AS wind_avg,
    sum(coalesce(ls, 0)) OVER r AS lightning_last_hour,
    coalesce(min(CASE WHEN ls >= 1 THEN ld END) OVER r, 1000) AS lightning_closest_km,
    CAST(month(make_timestamp(dateTime * 1000000)) AS INTEGER) AS month,
    CAST(dayofyear(make_timestamp(dateTime * 1000000)) AS INTEGER) AS day_of_year,
    CAST(hour(make_timestamp(dateTime * 1000000)) AS INTEGER) AS hour,
    sin(2 * pi() * dayofyear(make_timestamp(dateTime * 1000000)) / 365.25) AS sin_doy,
    cos(2 * pi() * dayofyear(make_timestamp(dateTime * 1000000)) / 365.25) AS cos_doy,
    CAST(coalesce(c = 1000, false) AS INTEGER) AS cond_Clear,
    CAST(coalesce(c IN (1003, 1006, 1009, 1030, 1135, 1147), false) AS INTEGER) AS cond_Cloudy,
    CAST(coalesce(c IN (1063, 1069, 1072, 1150, 1153, 1168, 1171, 1282)
      OR (c BETWEEN 1180 AND 1225 AND (c - 1180) % 3 = 0)
      OR (c BETWEEN 1237 AND 1264 AND (c - 1237) % 3 = 0), false) AS INTEGER) AS cond_Rain,
    CAST(coalesce(c IN (1066, 1087, 1114, 1117, 1273, 1276, 1279), false) AS INTEGER) AS cond_Storm
  FROM obs
  WINDOW w AS (PARTITION BY station_id ORDER BY dateTime),
         r AS (PARTITION BY station_id ORDER BY dateTime ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)),
filled AS (
  SELECT station_id, dateTime,
    last_value(pressure IGNORE NULLS) OVER f AS pressure,
    last_value(outTemp IGNORE NULLS) OVER f AS outTemp,
    last_value(outHumidity IGNORE NULLS) OVER f AS outHumidity,
    last_value(pressure_change IGNORE NULLS) OVER f AS pressure_change,
    last_value(temp_change IGNORE NULLS) OVER f AS temp_change,
    last_value(humidity_change IGNORE NULLS) OVER f AS humidity_change,
    last_value(rolling_rain IGNORE NULLS) OVER f AS rolling_rain,
    last_value(wind_avg IGNORE NULLS) OVER f AS wind_avg,
    lightning_last_hour, lightning_closest_km, month, day_of_year, hour, sin_doy, cos_doy,
    cond_Clear, cond_Cloudy, cond_Rain, cond_Storm
  FROM raw
  WINDOW f AS (PARTITION BY station_id ORDER BY dateTime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT * FROM filled
WHERE pressure IS NOT NULL AND outTemp IS NOT NULL AND outHumidity IS NOT NULL
  AND pressure_change IS NOT NULL AND temp_change IS NOT NULL AND humidity_change IS NOT NULL
  AND rolling_rain IS NOT NULL AND wind_avg IS NOT NULL
