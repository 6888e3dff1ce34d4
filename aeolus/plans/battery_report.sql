-- Per station with any landed battery or gateway document: the three page devices from its newest
-- accepted device page and the lightning sensor from its newest accepted gateway document at as_of.
WITH landed AS (
  SELECT DISTINCT doc_id, feed, station_id, fetched_at, payload FROM feed_docs
  WHERE feed IN ('battery', 'gateway') AND station_id IS NOT NULL),
stations_seen AS (SELECT DISTINCT station_id FROM landed),
pages AS (
  SELECT * FROM landed WHERE feed = 'battery' AND contains(lower(payload), '<html') AND contains(lower(payload), '</html>')
    AND fetched_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
gates AS (
  SELECT * FROM landed WHERE feed = 'gateway' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND fetched_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
newest_page AS (SELECT station_id, arg_max(payload, (fetched_at, doc_id)) AS payload FROM pages GROUP BY station_id),
newest_gate AS (SELECT station_id, arg_max(payload, (fetched_at, doc_id)) AS payload FROM gates GROUP BY station_id),
devices AS (
  SELECT * FROM (VALUES ('Console', 'Console'), ('Outdoor T&RH Sensor', 'Outdoor T&amp;RH Sensor'),
                        ('Sensor Array', 'Sensor Array')) AS v(device, markup)),
tips AS (
  SELECT p.station_id, v.device,
    regexp_replace(replace(replace(replace(replace(replace(replace(replace(
      regexp_extract(p.payload, '(?s)class="device-name"[^>]*>\s*' || v.markup
                     || '\s*</div>.*?class="ivu-tooltip"[^>]*>(.*?)</div>', 1),
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'),
      '^\s+|\s+$', '', 'g') AS t
  FROM newest_page p, devices v),
page_status AS (
  SELECT station_id, device,
    CASE WHEN t = '' THEN 'Unknown'
         WHEN device = 'Console' THEN
           CASE WHEN TRY_CAST(trim(split_part(t, 'V', 1)) AS DOUBLE) IS NULL THEN 'Unknown'
                WHEN TRY_CAST(trim(split_part(t, 'V', 1)) AS DOUBLE) < 4.0 THEN 'LOW' ELSE 'OK' END
         WHEN upper(t) IN ('OK', 'NORMAL') THEN 'OK' ELSE 'LOW' END AS status
  FROM tips),
light AS (
  SELECT station_id, 'Lightning' AS device,
    CASE WHEN NOT regexp_full_match(b, '\s*[+-]?\d+\s*') OR b IS NULL THEN 'Unknown'
         WHEN CAST(trim(b) AS BIGINT) >= 2 THEN 'OK' ELSE 'LOW' END AS status
  FROM (SELECT station_id, json_extract_string(payload, '$.lightning[0].battery') AS b FROM newest_gate)),
grid AS (
  SELECT s.station_id, d.device FROM stations_seen s,
    (SELECT unnest(['Console', 'Outdoor T&RH Sensor', 'Sensor Array', 'Lightning']) AS device) d)
SELECT g.station_id, g.device, coalesce(x.status, 'Unknown') AS status
FROM grid g LEFT JOIN (SELECT * FROM page_status UNION ALL SELECT * FROM light) x USING (station_id, device)
