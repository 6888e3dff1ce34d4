-- 16-point labels (ties to even, ties up) and 8-point label of every wind direction reading.
WITH obs AS (
  SELECT DISTINCT station_id, dateTime, windDir AS d FROM archive
  WHERE windDir IS NOT NULL AND NOT isnan(windDir))
SELECT station_id, dateTime,
  ['N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW']
    [CAST(round_even(d / 22.5, 0) AS INTEGER) % 16 + 1] AS compass16,
  ['N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW']
    [CAST(floor(d / 22.5 + 0.5) AS INTEGER) % 16 + 1] AS compass16_up,
  CASE WHEN d >= 0 AND d <= 360 THEN ['N','NE','E','SE','S','SW','W','NW']
    [CAST(floor((d + 22.5) / 45) AS INTEGER) % 8 + 1] END AS compass8
FROM obs
