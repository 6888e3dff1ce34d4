-- Mean hPa over (t - 300, t] and (t - 129900, t - 129600] for every distinct reading, and the difference.
WITH obs AS (
  SELECT DISTINCT station_id, dateTime, CASE WHEN isnan(barometer) THEN NULL ELSE barometer END AS b
  FROM archive),
r AS (
  SELECT o.station_id, o.dateTime,
    (SELECT avg(i.b * 33.8639e0) FROM obs i WHERE i.station_id = o.station_id
       AND i.dateTime > o.dateTime - 300 AND i.dateTime <= o.dateTime) AS recent,
    (SELECT avg(i.b * 33.8639e0) FROM obs i WHERE i.station_id = o.station_id
       AND i.dateTime > o.dateTime - 129900 AND i.dateTime <= o.dateTime - 129600) AS previous
  FROM obs o)
SELECT station_id, dateTime, recent, previous, recent - previous AS delta FROM r
