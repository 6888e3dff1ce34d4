WITH obs AS (
  SELECT DISTINCT ON (station_id, dateTime) station_id, dateTime,
    CASE WHEN isnan(barometer) THEN NULL ELSE barometer END * 33.8639 AS hpa, CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain
  FROM archive
), seen AS (
  SELECT station_id, dateTime, avg(hpa) OVER five AS recent,
    avg(hpa) OVER (PARTITION BY station_id ORDER BY dateTime RANGE BETWEEN 129899 PRECEDING AND 129600 PRECEDING) AS previous,
    count(rain) OVER later AS known, sum(greatest(rain, 0)) OVER later * 25.4 AS rain_next
  FROM obs
  WINDOW five AS (PARTITION BY station_id ORDER BY dateTime RANGE BETWEEN 299 PRECEDING AND CURRENT ROW),
    later AS (PARTITION BY station_id ORDER BY dateTime RANGE BETWEEN 1 FOLLOWING AND 86400 FOLLOWING)
), rounded AS (
  SELECT *, round_even(recent * 10000, 0) / 10000 AS p, round_even((recent - previous) * 10000, 0) / 10000 AS d
  FROM seen WHERE known > 0
), told AS (
  SELECT station_id, rain_next, CASE
      WHEN p > 1020 AND d > 0 THEN 'Sunny and dry'
      WHEN p BETWEEN 1013 AND 1020 AND abs(d) < 0.5 THEN 'Partly cloudy and stable'
      WHEN p < 1010 AND d < -1 THEN 'Rain or storms likely'
      WHEN d > 1 THEN 'Improving conditions'
      WHEN d < -1 THEN 'Worsening conditions, clouds or rain'
      ELSE 'Mixed or stable weather' END AS outlook
  FROM rounded
)
SELECT station_id, outlook, count(*) AS readings, avg(CASE WHEN rain_next > 0 THEN 1.0 ELSE 0.0 END) AS rain_share, avg(rain_next) AS mean_rain_mm
FROM (SELECT * FROM told UNION ALL SELECT station_id, rain_next, 'all' FROM told) GROUP BY ALL
