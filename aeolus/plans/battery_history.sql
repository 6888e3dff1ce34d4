-- Status of the three page-listed devices on every accepted device page.
WITH docs AS (
  SELECT DISTINCT doc_id, station_id, fetched_at, payload FROM feed_docs
  WHERE feed = 'battery' AND contains(lower(payload), '<html') AND contains(lower(payload), '</html>')),
devices AS (
  SELECT * FROM (VALUES ('Console', 'Console'), ('Outdoor T&RH Sensor', 'Outdoor T&amp;RH Sensor'),
                        ('Sensor Array', 'Sensor Array')) AS v(device, markup)),
tips AS (
  SELECT d.doc_id, d.station_id, d.fetched_at, v.device,
    regexp_extract(d.payload, '(?s)class="device-name"[^>]*>\s*' || v.markup
                   || '\s*</div>.*?class="ivu-tooltip"[^>]*>(.*?)</div>', 1) AS raw
  FROM docs d, devices v),
txt AS (
  SELECT *, regexp_replace(replace(replace(replace(replace(replace(replace(replace(raw,
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'),
      '^\s+|\s+$', '', 'g') AS t
  FROM tips)
SELECT doc_id, station_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, device,
  CASE WHEN t = '' THEN 'Unknown'
       WHEN device = 'Console' THEN
         CASE WHEN TRY_CAST(trim(split_part(t, 'V', 1)) AS DOUBLE) IS NULL THEN 'Unknown'
              WHEN TRY_CAST(trim(split_part(t, 'V', 1)) AS DOUBLE) < 4.0 THEN 'LOW' ELSE 'OK' END
       WHEN upper(t) IN ('OK', 'NORMAL') THEN 'OK' ELSE 'LOW' END AS status
FROM txt
