-- Per station, the newest accepted condition poll at or before as_of and its code, text and icon.
WITH docs AS (
  SELECT DISTINCT doc_id, station_id, fetched_at, payload FROM feed_docs
  WHERE feed = 'condition' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND fetched_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
newest AS (SELECT station_id, arg_max(doc_id, (fetched_at, doc_id)) AS doc_id FROM docs
  WHERE station_id IS NOT NULL GROUP BY station_id),
p AS (
  SELECT d.station_id, d.doc_id, d.fetched_at,
    json_extract(payload, '$.current.condition.code') AS code_j,
    json_extract_string(payload, '$.current.condition.text') AS text,
    json_extract_string(payload, '$.current.condition.icon') AS icon
  FROM docs d JOIN newest USING (doc_id))
SELECT station_id, doc_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
  CASE WHEN json_type(code_j) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(code_j AS VARCHAR) AS INTEGER) END AS code,
  text, icon
FROM p
