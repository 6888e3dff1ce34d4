-- Per city, the newest accepted forecast document at as_of: the first hourly entry at as_of's hour
-- in the city's zone (else the first entry) and the first day's figures, or the error.
WITH docs AS (
  SELECT DISTINCT doc_id, source_key, fetched_at, payload FROM feed_docs
  WHERE feed = 'cities' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND fetched_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
newest AS (SELECT source_key, arg_max(doc_id, (fetched_at, doc_id)) AS doc_id FROM docs
  WHERE source_key IS NOT NULL GROUP BY source_key),
p AS (
  SELECT d.doc_id, regexp_replace(d.source_key, '^city:', '') AS city,
    json_extract(payload, '$.forecast.forecastday[0]') AS fd,
    json_extract_string(payload, '$.error.message') AS msg,
    hour(timezone(json_extract_string(payload, '$.location.tz_id'), TIMESTAMPTZ '2025-01-01 00:00:00+00')) AS h
  FROM docs d JOIN newest USING (doc_id)),
hours AS (
  SELECT p.*, json_extract(fd, '$.hour[*]') AS hs FROM p),
pick AS (
  SELECT *, coalesce(
      list_filter(hs, lambda x: hour(try_strptime(json_extract_string(x, '$.time'), '%Y-%m-%d %H:%M')) = h)[1],
      hs[1]) AS e
  FROM hours)
SELECT city, doc_id,
  json_extract_string(e, '$.time') AS hour_time,
  CASE WHEN json_type(e, '$.temp_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract_string(e, '$.temp_c') AS DOUBLE) END AS hour_temp_c,
  json_extract_string(e, '$.condition.text') AS hour_condition,
  CASE WHEN json_type(fd, '$.day.mintemp_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract_string(fd, '$.day.mintemp_c') AS DOUBLE) END AS min_temp_c,
  CASE WHEN json_type(fd, '$.day.maxtemp_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract_string(fd, '$.day.maxtemp_c') AS DOUBLE) END AS max_temp_c,
  json_extract_string(fd, '$.day.condition.text') AS day_condition,
  CASE WHEN fd IS NULL THEN coalesce(msg, 'No forecast') END AS error
FROM pick
