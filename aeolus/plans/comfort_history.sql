-- Feels-like temperature and comfort word of every reading carrying the three comfort inputs.
WITH obs AS (
  SELECT DISTINCT station_id, dateTime,
    CASE WHEN isnan(outTemp) THEN NULL ELSE outTemp END AS outTemp,
    CASE WHEN isnan(dewpoint) THEN NULL ELSE dewpoint END AS dewpoint,
    CASE WHEN isnan(heatindex) THEN NULL ELSE heatindex END AS heatindex,
    CASE WHEN isnan(windchill) THEN NULL ELSE windchill END AS windchill
  FROM archive),
c AS (
  SELECT station_id, dateTime,
    round_even((outTemp - 32) * 5 / 9 * 10, 0) / 10 AS t,
    round_even((heatindex - 32) * 5 / 9 * 10, 0) / 10 AS hi,
    round_even((windchill - 32) * 5 / 9 * 10, 0) / 10 AS wc
  FROM obs WHERE dewpoint IS NOT NULL AND heatindex IS NOT NULL AND windchill IS NOT NULL),
f AS (
  SELECT station_id, dateTime,
    CASE WHEN t IS NULL THEN NULL WHEN hi > t THEN hi WHEN wc < t THEN wc ELSE t END AS feels_like_c
  FROM c)
SELECT station_id, dateTime, feels_like_c,
  CASE WHEN feels_like_c IS NULL THEN NULL WHEN feels_like_c < 6 THEN 'Freezing'
       WHEN feels_like_c < 15 THEN 'Cold' WHEN feels_like_c < 20 THEN 'Chilly'
       WHEN feels_like_c < 26 THEN 'Perfect' WHEN feels_like_c < 31 THEN 'Warm'
       WHEN feels_like_c < 36 THEN 'Hot' ELSE 'Boiling' END AS comfort
FROM f
