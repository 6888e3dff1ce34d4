-- Per station and local date: UV reading counts, the mean UV of all readings and of daylight
-- readings (inside the day's sunrise..sunset), and the whole-number figure a week would use.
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
  SELECT DISTINCT a.station_id, a.dateTime, coalesce(s.tz, 'Australia/Brisbane') AS tz,
    CASE WHEN isnan(UV) THEN NULL ELSE UV END AS UV
  FROM archive a LEFT JOIN stations s USING (station_id)),
dated AS (
  SELECT o.*, CAST(timezone(tz, to_timestamp(dateTime)) AS DATE) AS local_date FROM obs o),
flagged AS (
  SELECT d.*, to_timestamp(d.dateTime) >= sun.sunrise AND to_timestamp(d.dateTime) <= sun.sunset AS daylight
  FROM dated d LEFT JOIN sun USING (station_id, local_date)),
agg AS (
  SELECT station_id, local_date, count(UV) AS uv_readings,
    count(UV) FILTER (WHERE daylight) AS daylight_uv_readings,
    CAST(sum(CAST(UV AS DECIMAL(38,18))) AS DOUBLE) / count(UV) AS all_uv,
    CAST(sum(CAST(UV AS DECIMAL(38,18))) FILTER (WHERE daylight) AS DOUBLE)
      / count(UV) FILTER (WHERE daylight) AS day_uv
  FROM flagged GROUP BY ALL)
SELECT station_id, local_date, uv_readings, daylight_uv_readings,
  round_even(all_uv * 100, 0) / 100 AS all_avg_uv,
  round_even(day_uv * 100, 0) / 100 AS daylight_avg_uv,
  CAST(round_even(coalesce(day_uv, all_uv), 0) AS BIGINT) AS avg_uv
FROM agg
