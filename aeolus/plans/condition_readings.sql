-- Every accepted condition poll: integer code, text, icon and the code's weather category.
WITH docs AS (
  SELECT DISTINCT doc_id, station_id, fetched_at, payload FROM feed_docs
  WHERE feed = 'condition' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
p AS (
  SELECT doc_id, station_id, fetched_at,
    json_extract(payload, '$.current.condition.code') AS code_j,
    json_extract_string(payload, '$.current.condition.text') AS text,
    json_extract_string(payload, '$.current.condition.icon') AS icon
  FROM docs),
c AS (
  SELECT doc_id, station_id, fetched_at,
    CASE WHEN json_type(code_j) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(code_j AS VARCHAR) AS INTEGER) END AS code,
    text, icon
  FROM p)
SELECT doc_id, station_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, code, text, icon,
  CASE WHEN code = 1000 THEN 'Clear'
       WHEN code IN (1003, 1006, 1009, 1030, 1135, 1147) THEN 'Cloudy'
       WHEN code IN (1066, 1087, 1114, 1117, 1273, 1276, 1279) THEN 'Storm'
       WHEN code IN (1063, 1069, 1072, 1150, 1153, 1168, 1171, 1282)
         OR (code BETWEEN 1180 AND 1225 AND (code - 1180) % 3 = 0)
         OR (code BETWEEN 1237 AND 1264 AND (code - 1237) % 3 = 0) THEN 'Rain' END AS category
FROM c
