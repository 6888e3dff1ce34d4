WITH obs AS (
  SELECT DISTINCT ON (station_id, dateTime) station_id, dateTime, conditions,
    CASE WHEN isnan(barometer) THEN NULL ELSE barometer END AS barometer, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure, CASE WHEN isnan(outTemp) THEN NULL ELSE outTemp END AS outTemp,
    CASE WHEN isnan(outHumidity) THEN NULL ELSE outHumidity END AS outHumidity, CASE WHEN isnan(windSpeed) THEN NULL ELSE windSpeed END AS windSpeed, CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain,
    CASE WHEN isnan(lightning_strike_count) THEN NULL ELSE lightning_strike_count END AS strikes, CASE WHEN isnan(lightning_distance) THEN NULL ELSE lightning_distance END AS distance
  FROM archive
)
SELECT station_id, CAST(ceil(dateTime / 300.0) * 300 AS BIGINT) AS "dateTime", count(*) AS readings,
  avg(barometer) AS barometer, avg(pressure) AS pressure, avg(outTemp) AS "outTemp", avg(outHumidity) AS "outHumidity",
  avg(windSpeed) AS "windSpeed", sum(rain) AS rain, sum(strikes) AS lightning_strike_count,
  min(distance) FILTER (strikes >= 1) AS lightning_distance,
  arg_max(conditions, dateTime) FILTER (conditions IS NOT NULL) AS conditions
FROM obs GROUP BY ALL
