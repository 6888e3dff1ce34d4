-- Every accepted gateway document's first co2 reading, parsed from text and rated.
WITH docs AS (
  SELECT DISTINCT doc_id, station_id, fetched_at, payload FROM feed_docs
  WHERE feed = 'gateway' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
r AS (SELECT doc_id, station_id, fetched_at, json_extract(payload, '$.co2[0]') AS f FROM docs),
v AS (
  SELECT doc_id, station_id, fetched_at, f,
    json_extract(f, '$.temp') IS NOT NULL AS t_in, json_extract(f, '$.humidity') IS NOT NULL AS h_in,
    json_extract(f, '$.CO2') IS NOT NULL AS c_in, json_extract(f, '$.PM25') IS NOT NULL AS p25_in,
    json_extract(f, '$.PM10') IS NOT NULL AS p10_in,
    TRY_CAST(regexp_replace(json_extract_string(f, '$.temp'), '^\s+|\s+$', '', 'g') AS DOUBLE) AS t,
    TRY_CAST(regexp_replace(replace(json_extract_string(f, '$.humidity'), '%', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) AS h,
    CASE WHEN regexp_full_match(json_extract_string(f, '$.CO2'), '\s*[+-]?\d+\s*')
         THEN TRY_CAST(trim(json_extract_string(f, '$.CO2')) AS BIGINT) END AS c,
    TRY_CAST(regexp_replace(json_extract_string(f, '$.PM25'), '^\s+|\s+$', '', 'g') AS DOUBLE) AS p25,
    TRY_CAST(regexp_replace(json_extract_string(f, '$.PM10'), '^\s+|\s+$', '', 'g') AS DOUBLE) AS p10
  FROM r),
ok AS (
  SELECT *, (f IS NOT NULL AND t_in AND h_in AND t IS NOT NULL AND h IS NOT NULL
             AND (NOT c_in OR c IS NOT NULL) AND (NOT p25_in OR p25 IS NOT NULL)
             AND (NOT p10_in OR p10 IS NOT NULL)) AS valid
  FROM v),
reading AS (
  SELECT doc_id, station_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
    CASE WHEN valid THEN t END AS temp, CASE WHEN valid THEN h END AS humidity,
    CASE WHEN valid THEN CASE WHEN c_in THEN c ELSE 0 END END AS co2,
    CASE WHEN valid THEN CASE WHEN p25_in THEN p25 ELSE 0 END END AS pm25,
    CASE WHEN valid THEN CASE WHEN p10_in THEN p10 ELSE 0 END END AS pm10
  FROM ok)
SELECT doc_id, station_id, fetched_at, temp, humidity, co2, pm25, pm10,
  CASE WHEN temp IS NULL OR humidity IS NULL THEN NULL WHEN temp < 21 THEN 'Chilly'
       WHEN temp <= 27 THEN CASE WHEN humidity < 50 THEN 'Perfect' ELSE 'Good' END
       WHEN temp <= 30 THEN 'Reasonable' WHEN temp <= 33 THEN 'Toasty' ELSE 'Way too hot!' END AS area_comfort,
  CASE WHEN pm25 IS NULL OR pm25 < 0 THEN 'Unknown' WHEN pm25 <= 12 THEN 'Good' WHEN pm25 <= 35.4 THEN 'Moderate'
       WHEN pm25 <= 55.4 THEN 'Poor' WHEN pm25 <= 150.4 THEN 'Unhealthy' WHEN pm25 <= 250.4 THEN 'Severe'
       ELSE 'Hazardous' END AS pm25_rating,
  CASE WHEN pm10 IS NULL OR pm10 < 0 THEN 'Unknown' WHEN pm10 <= 12 THEN 'Good' WHEN pm10 <= 35.4 THEN 'Moderate'
       WHEN pm10 <= 55.4 THEN 'Poor' WHEN pm10 <= 150.4 THEN 'Unhealthy' WHEN pm10 <= 250.4 THEN 'Severe'
       ELSE 'Hazardous' END AS pm10_rating,
  CASE WHEN co2 IS NULL OR co2 < 0 THEN 'Unknown' WHEN co2 < 350 THEN 'Good' WHEN co2 < 1000 THEN 'Moderate'
       WHEN co2 < 2000 THEN 'Poor' WHEN co2 < 5000 THEN 'Unhealthy' WHEN co2 < 40000 THEN 'Severe'
       ELSE 'Hazardous' END AS co2_rating,
  CASE WHEN pm10 IS NULL OR pm10 < 0 THEN 'Unknown' WHEN pm10 <= 20 THEN 'Good' WHEN pm10 <= 50 THEN 'Moderate'
       WHEN pm10 <= 100 THEN 'Poor' WHEN pm10 <= 150 THEN 'Very Poor' ELSE 'Hazardous' END AS pm10_alt_rating
FROM reading
