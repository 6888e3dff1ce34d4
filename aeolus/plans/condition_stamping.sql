-- Each condition poll with an integer code targets its station's newest distinct reading at or
-- before the poll (whole seconds); a reading takes the code of its latest targeting poll.
WITH obs AS (SELECT DISTINCT station_id, dateTime, conditions FROM archive),
docs AS (
  SELECT DISTINCT doc_id, station_id, fetched_at, payload FROM feed_docs
  WHERE feed = 'condition' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
polls AS (
  SELECT doc_id, station_id, fetched_at,
    CAST(floor(epoch_us(fetched_at) / 1000000) AS BIGINT) AS poll_s,
    TRY_CAST(CAST(json_extract(payload, '$.current.condition.code') AS VARCHAR) AS INTEGER) AS code,
    json_type(json_extract(payload, '$.current.condition.code')) AS code_type
  FROM docs WHERE station_id IS NOT NULL),
targets AS (
  SELECT p.doc_id, p.fetched_at, p.code, o.station_id, o.dateTime
  FROM polls p ASOF JOIN obs o ON p.station_id = o.station_id AND p.poll_s >= o.dateTime
  WHERE p.code_type IN ('BIGINT', 'UBIGINT') AND p.code IS NOT NULL),
stamps AS (
  SELECT station_id, dateTime, arg_max(code, (fetched_at, doc_id)) AS stamp FROM targets GROUP BY ALL)
SELECT o.station_id, o.dateTime, CAST(coalesce(s.stamp, o.conditions) AS INTEGER) AS conditions
FROM obs o LEFT JOIN stamps s USING (station_id, dateTime)
