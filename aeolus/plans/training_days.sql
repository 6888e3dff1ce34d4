-- Whole elapsed days from each station's first to last reading; 0 without readings.
WITH ids AS (SELECT station_id FROM stations UNION SELECT station_id FROM archive),
span AS (SELECT station_id, min(dateTime) AS lo, max(dateTime) AS hi FROM archive GROUP BY station_id)
SELECT ids.station_id, CAST(coalesce(floor((hi - lo) / 86400), 0) AS BIGINT) AS training_days
FROM ids LEFT JOIN span USING (station_id)
