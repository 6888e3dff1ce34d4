-- First forecast day of every accepted city forecast document, or the error when there is none.
WITH docs AS (
  SELECT DISTINCT doc_id, source_key, fetched_at, payload FROM feed_docs
  WHERE feed = 'cities' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
p AS (
  SELECT doc_id, regexp_replace(source_key, '^city:', '') AS city, fetched_at,
    json_extract(payload, '$.forecast.forecastday[0]') AS fd,
    json_extract_string(payload, '$.error.message') AS msg
  FROM docs)
SELECT doc_id, city, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
  TRY_CAST(json_extract_string(fd, '$.date') AS DATE) AS forecast_date,
  CASE WHEN json_type(fd, '$.day.mintemp_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract_string(fd, '$.day.mintemp_c') AS DOUBLE) END AS min_temp_c,
  CASE WHEN json_type(fd, '$.day.maxtemp_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract_string(fd, '$.day.maxtemp_c') AS DOUBLE) END AS max_temp_c,
  json_extract_string(fd, '$.day.condition.text') AS day_condition,
  CASE WHEN fd IS NOT NULL THEN CAST(coalesce(json_array_length(fd, '$.hour'), 0) AS INTEGER) END AS hours,
  CASE WHEN fd IS NULL THEN coalesce(msg, 'No forecast') END AS error
FROM p
