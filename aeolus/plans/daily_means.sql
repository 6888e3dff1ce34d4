-- Mean °C and mean hPa per station and UTC date; days missing either mean are dropped.
WITH obs AS (
  SELECT DISTINCT station_id, dateTime,
    CASE WHEN isnan(outTemp) THEN NULL ELSE outTemp END AS outTemp,
    CASE WHEN isnan(barometer) THEN NULL ELSE barometer END AS barometer
  FROM archive)
SELECT station_id, CAST(make_timestamp(dateTime * 1000000) AS DATE) AS date,
  (avg(outTemp) - 32) * 5 / 9 AS y, avg(barometer) * 33.8639e0 AS barometer_hpa
FROM obs GROUP BY ALL
HAVING avg(outTemp) IS NOT NULL AND avg(barometer) IS NOT NULL
