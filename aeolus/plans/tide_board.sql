-- Tide extremes from each station's newest accepted tide document at as_of, flagged past or future.
WITH docs AS (
  SELECT DISTINCT doc_id, station_id, fetched_at, payload FROM feed_docs
  WHERE feed = 'tides' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND fetched_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
newest AS (SELECT station_id, arg_max(doc_id, (fetched_at, doc_id)) AS doc_id FROM docs
  WHERE station_id IS NOT NULL GROUP BY station_id),
ev AS (
  SELECT d.doc_id, d.station_id, d.fetched_at, coalesce(s.tz, 'Australia/Brisbane') AS tz,
    json_extract(d.payload, '$.meta.station') AS st, unnest(json_extract(d.payload, '$.data[*]')) AS e
  FROM docs d JOIN newest USING (doc_id) LEFT JOIN stations s ON s.station_id = d.station_id),
parsed AS (
  SELECT *, json_extract_string(e, '$.time') AS t FROM ev),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|\+00:00)')
              THEN TRY_CAST(regexp_replace(t, '(Z|\+00:00)$', '') AS TIMESTAMP) END AS event_time
  FROM parsed)
SELECT station_id, event_time,
  strftime(timezone(tz, CAST(event_time AS TIMESTAMPTZ)), '%H:%M') AS time_local,
  strftime(timezone(tz, CAST(event_time AS TIMESTAMPTZ)), '%Y-%m-%d %H:%M') AS time_full,
  CASE WHEN json_type(e, '$.height') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract_string(e, '$.height') AS DOUBLE) END AS height,
  json_extract_string(e, '$.type') AS type,
  event_time > TIMESTAMP '2025-01-01 00:00:00' AS is_future,
  json_extract_string(st, '$.name') AS tide_station,
  json_extract_string(st, '$.source') AS source,
  CASE WHEN json_type(st, '$.distance') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract_string(st, '$.distance') AS DOUBLE) END AS distance_km
FROM timed WHERE event_time IS NOT NULL
