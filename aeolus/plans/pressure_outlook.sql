-- Pressure figures and outlook text at each station's newest reading at or before as_of.
WITH obs AS (
  SELECT DISTINCT station_id, dateTime, CASE WHEN isnan(barometer) THEN NULL ELSE barometer END AS b
  FROM archive WHERE dateTime <= 1735689600),
newest AS (SELECT station_id, max(dateTime) AS dateTime FROM obs GROUP BY station_id),
r AS (
  SELECT n.station_id, n.dateTime,
    (SELECT avg(i.b * 33.8639e0) FROM obs i WHERE i.station_id = n.station_id
       AND i.dateTime > n.dateTime - 300 AND i.dateTime <= n.dateTime) AS recent,
    (SELECT avg(i.b * 33.8639e0) FROM obs i WHERE i.station_id = n.station_id
       AND i.dateTime > n.dateTime - 129900 AND i.dateTime <= n.dateTime - 129600) AS previous
  FROM newest n)
SELECT station_id, dateTime, recent, previous, recent - previous AS delta,
  CASE WHEN recent > 1020 AND recent - previous > 0 THEN 'Sunny and dry'
       WHEN recent >= 1013 AND recent <= 1020 AND abs(recent - previous) < 0.5 THEN 'Partly cloudy and stable'
       WHEN recent < 1010 AND recent - previous < -1 THEN 'Rain or storms likely'
       WHEN recent - previous > 1 THEN 'Improving conditions'
       WHEN recent - previous < -1 THEN 'Worsening conditions, clouds or rain'
       ELSE 'Mixed or stable weather' END AS outlook
FROM r
