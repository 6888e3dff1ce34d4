-- One-hot weather categories of every distinct reading's provider condition code.
WITH obs AS (SELECT DISTINCT station_id, dateTime, conditions AS c FROM archive)
SELECT station_id, dateTime,
  CAST(coalesce(c = 1000, false) AS INTEGER) AS cond_Clear,
  CAST(coalesce(c IN (1003, 1006, 1009, 1030, 1135, 1147), false) AS INTEGER) AS cond_Cloudy,
  CAST(coalesce(c IN (1063, 1069, 1072, 1150, 1153, 1168, 1171, 1282)
    OR (c BETWEEN 1180 AND 1225 AND (c - 1180) % 3 = 0)
    OR (c BETWEEN 1237 AND 1264 AND (c - 1237) % 3 = 0), false) AS INTEGER) AS cond_Rain,
  CAST(coalesce(c IN (1066, 1087, 1114, 1117, 1273, 1276, 1279), false) AS INTEGER) AS cond_Storm
FROM obs
