-- Every feature with properties in every accepted fire document, matched to each station whose
-- trimmed, lower-cased, non-blank watched suburb occurs in its area, locality or warning text.
WITH docs AS (
  SELECT DISTINCT doc_id, payload FROM feed_docs
  WHERE feed = 'fire' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
features AS (
  SELECT doc_id, CAST(f.i - 1 AS INTEGER) AS position, f.feat
  FROM docs, LATERAL (SELECT unnest(json_extract(payload, '$.features[*]')) AS feat,
                              generate_subscripts(json_extract(payload, '$.features[*]'), 1) AS i) f),
alerts AS (
  SELECT doc_id, position,
    lower(json_extract_string(feat, '$.properties.WarningArea')) AS area,
    lower(json_extract_string(feat, '$.properties.Locality')) AS locality,
    lower(json_extract_string(feat, '$.properties.WarningText')) AS txt
  FROM features WHERE json_type(json_extract(feat, '$.properties')) = 'OBJECT'),
areas AS (
  SELECT DISTINCT station_id, lower(regexp_replace(suburb, '^\s+|\s+$', '', 'g')) AS suburb
  FROM watch_areas)
SELECT a.doc_id, a.position, w.station_id, min(w.suburb) AS matched_suburb
FROM alerts a JOIN areas w
  ON w.suburb <> '' AND (contains(a.area, w.suburb) OR contains(a.locality, w.suburb) OR contains(a.txt, w.suburb))
GROUP BY ALL
