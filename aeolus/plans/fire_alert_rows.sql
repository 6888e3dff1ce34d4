-- Every feature with properties in every accepted fire document: defaults for absent keys,
-- publish time as Brisbane wall time, warning text and severity rank.
WITH docs AS (
  SELECT DISTINCT doc_id, fetched_at, payload FROM feed_docs
  WHERE feed = 'fire' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
features AS (
  SELECT doc_id, fetched_at, CAST(f.i - 1 AS INTEGER) AS position, json_extract(f.feat, '$.properties') AS p
  FROM docs, LATERAL (SELECT unnest(json_extract(payload, '$.features[*]')) AS feat,
                              generate_subscripts(json_extract(payload, '$.features[*]'), 1) AS i) f),
props AS (
  SELECT doc_id, fetched_at, position, p,
    regexp_replace(json_extract_string(p, '$.PublishDateLocal_ISO'), '^\s+|\s+$', '', 'g') AS pub
  FROM features WHERE json_type(p) = 'OBJECT'),
times AS (
  SELECT *, coalesce(
      strftime(timezone('Australia/Brisbane', try_strptime(regexp_replace(pub, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')),
               '%Y-%m-%d %H:%M:%S'),
      strftime(try_strptime(pub, '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%d %H:%M:%S')) AS pub_local
  FROM props)
SELECT doc_id, position, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
  CASE WHEN json_extract(p, '$.WarningLevel') IS NULL THEN 'Unknown' ELSE json_extract_string(p, '$.WarningLevel') END AS warning_level,
  CASE WHEN json_extract(p, '$.WarningTitle') IS NULL THEN 'No Title' ELSE json_extract_string(p, '$.WarningTitle') END AS warning_title,
  CASE WHEN json_extract(p, '$.Header') IS NULL THEN 'No Header' ELSE json_extract_string(p, '$.Header') END AS header,
  coalesce(pub_local, 'Unknown') AS publish_time,
  CASE WHEN json_extract(p, '$.Locality') IS NULL THEN 'Unknown' ELSE json_extract_string(p, '$.Locality') END AS locality,
  CASE WHEN json_extract(p, '$.WarningArea') IS NULL THEN 'Unknown' ELSE json_extract_string(p, '$.WarningArea') END AS warning_area,
  CASE WHEN json_extract(p, '$.CurrentStatus') IS NULL THEN 'Unknown' ELSE json_extract_string(p, '$.CurrentStatus') END AS current_status,
  CASE WHEN json_extract(p, '$.Location') IS NULL THEN 'Unknown' ELSE json_extract_string(p, '$.Location') END AS location,
  json_extract_string(p, '$.WarningText') AS warning_text,
  CAST(CASE lower(CASE WHEN json_extract(p, '$.WarningLevel') IS NULL THEN 'Unknown'
                       ELSE json_extract_string(p, '$.WarningLevel') END)
       WHEN 'emergency warning' THEN 4 WHEN 'watch and act' THEN 3 WHEN 'advice' THEN 2
       WHEN 'information' THEN 1 ELSE 0 END AS INTEGER) AS severity
FROM times
