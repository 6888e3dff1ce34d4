-- Rejected payloads are told apart by simple signs that the stored tables' documents follow.
WITH docs AS (
  SELECT DISTINCT ON (doc_id) doc_id, feed, source_key, station_id, fetched_at::TIMESTAMP AS fetched_at,
    CASE WHEN feed IN ('battery', 'dams')
           THEN lower(payload) LIKE '%<html%' AND lower(payload) LIKE '%</html>%'
         WHEN feed = 'warnings' THEN regexp_matches(payload, '<rss') AND regexp_matches(payload, '</rss>\s*$')
         ELSE json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' END AS accepted
  FROM feed_docs WHERE feed IN ('fire', 'cities', 'warnings', 'battery', 'tides', 'dams')
), pairs AS (
  SELECT f.*, g.doc_id AS older, epoch(f.fetched_at) - epoch(g.fetched_at) AS age,
    timezone(CASE WHEN f.feed = 'tides' THEN coalesce(s.tz, 'Australia/Brisbane') ELSE 'Australia/Brisbane' END, timezone('UTC', f.fetched_at))::DATE
      = timezone(CASE WHEN f.feed = 'tides' THEN coalesce(s.tz, 'Australia/Brisbane') ELSE 'Australia/Brisbane' END, timezone('UTC', g.fetched_at))::DATE AS same_day
  FROM docs f
  LEFT JOIN docs g ON g.accepted AND g.feed = f.feed AND g.source_key = f.source_key AND g.fetched_at <= f.fetched_at
  LEFT JOIN stations s ON s.station_id = f.station_id
  WHERE f.accepted IS NOT TRUE
  QUALIFY row_number() OVER (PARTITION BY f.doc_id ORDER BY g.fetched_at DESC NULLS LAST, g.doc_id DESC) = 1
), judged AS (
  SELECT *, CASE
      WHEN age < CASE feed WHEN 'fire' THEN 1800 WHEN 'cities' THEN 3600 WHEN 'warnings' THEN 36000 WHEN 'battery' THEN 43200 ELSE 86400 END
           AND (feed NOT IN ('tides', 'dams') OR same_day) THEN 'fresh'
      WHEN older IS NOT NULL AND feed IN ('fire', 'cities') THEN 'stale'
      ELSE 'nothing' END AS served
  FROM pairs
)
SELECT doc_id, feed, source_key, fetched_at, served,
  CASE WHEN served <> 'nothing' THEN older END AS served_doc_id,
  CASE WHEN served <> 'nothing' THEN age END AS age_s
FROM judged
