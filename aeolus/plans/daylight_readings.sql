-- Distinct readings inside [sunrise, sunset] of their own local day (days without times left out).
WITH docs AS (
  SELECT DISTINCT doc_id, station_id, fetched_at, request_date, payload FROM feed_docs
  WHERE feed = 'sun' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
sun_parsed AS (
  SELECT d.doc_id, d.station_id, d.fetched_at, d.request_date,
    json_extract_string(d.payload, '$.status') AS status,
    try_strptime(CAST(d.request_date AS VARCHAR) || ' ' || json_extract_string(d.payload, '$.results.sunrise'),
                 '%Y-%m-%d %I:%M:%S %p') AS rise_local,
    try_strptime(CAST(d.request_date AS VARCHAR) || ' ' || json_extract_string(d.payload, '$.results.sunset'),
                 '%Y-%m-%d %I:%M:%S %p') AS set_local,
    coalesce(s.tz, 'Australia/Brisbane') AS tz
  FROM docs d LEFT JOIN stations s USING (station_id)),
sun AS (
  SELECT station_id, request_date AS local_date,
    arg_max(timezone(tz, rise_local), (fetched_at, doc_id)) AS sunrise,
    arg_max(timezone(tz, set_local), (fetched_at, doc_id)) AS sunset
  FROM sun_parsed
  WHERE status = 'OK' AND rise_local IS NOT NULL AND set_local IS NOT NULL
  GROUP BY ALL),
obs AS (
  SELECT DISTINCT a.station_id, a.dateTime, coalesce(s.tz, 'Australia/Brisbane') AS tz
  FROM archive a LEFT JOIN stations s USING (station_id)),
dated AS (SELECT *, CAST(timezone(tz, to_timestamp(dateTime)) AS DATE) AS local_date FROM obs)
SELECT d.station_id, d.dateTime, d.local_date
FROM dated d JOIN sun USING (station_id, local_date)
WHERE to_timestamp(d.dateTime) >= sun.sunrise AND to_timestamp(d.dateTime) <= sun.sunset
