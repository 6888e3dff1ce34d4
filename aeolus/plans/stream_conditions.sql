-- Each distinct reading takes the code of the newest accepted condition poll with an integer
-- code made in [dateTime, dateTime + 300) seconds, else keeps its stored code.
WITH obs AS (SELECT DISTINCT station_id, dateTime, conditions FROM archive),
docs AS (
  SELECT DISTINCT doc_id, station_id, fetched_at, payload FROM feed_docs
  WHERE feed = 'condition' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
polls AS (
  SELECT doc_id, station_id, fetched_at, epoch_us(fetched_at) / 1e6 AS f,
    TRY_CAST(CAST(json_extract(payload, '$.current.condition.code') AS VARCHAR) AS INTEGER) AS code
  FROM docs
  WHERE json_type(json_extract(payload, '$.current.condition.code')) IN ('BIGINT', 'UBIGINT')),
best AS (
  SELECT o.station_id, o.dateTime, arg_max(p.code, (p.fetched_at, p.doc_id)) AS stamp
  FROM obs o JOIN polls p ON p.station_id = o.station_id AND o.dateTime <= p.f AND p.f < o.dateTime + 300
  WHERE p.code IS NOT NULL
  GROUP BY ALL)
SELECT o.station_id, o.dateTime, CAST(coalesce(b.stamp, o.conditions) AS INTEGER) AS conditions
FROM obs o LEFT JOIN best b USING (station_id, dateTime)
