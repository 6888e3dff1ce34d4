-- Watched dams (Corrin Gorge, Lake Tamsell, Brennock Weir) in every accepted bulk-water page:
-- first parsable ML cell as volume and first parsable % cell as percent full, with a colour band.
WITH docs AS (
  SELECT DISTINCT doc_id, fetched_at, payload FROM feed_docs
  WHERE feed = 'dams' AND contains(lower(payload), '<html') AND contains(lower(payload), '</html>')),
trs AS (SELECT doc_id, fetched_at, unnest(regexp_extract_all(payload, '(?is)<tr[^>]*>(.*?)</tr>', 1)) AS tr FROM docs),
cells AS (
  SELECT doc_id, fetched_at,
    list_transform(regexp_extract_all(tr, '(?is)<t[dh][^>]*>(.*?)</t[dh]>', 1),
      lambda c: replace(replace(replace(replace(replace(replace(replace(regexp_replace(c, '<[^>]*>', '', 'g'),
        '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&')) AS cs
  FROM trs),
kept AS (
  SELECT doc_id, fetched_at, cs,
    regexp_replace(replace(cs[1], 'View historical dam levels', ''), '^\s+|\s+$', '', 'g') AS name,
    list_filter(cs[2:], lambda c: NOT contains(c, 'View historical dam levels')) AS rest
  FROM cells
  WHERE len(cs) >= 4 AND contains(cs[1], 'View historical dam levels')
    AND (contains(cs[1], 'Corrin Gorge') OR contains(cs[1], 'Lake Tamsell') OR contains(cs[1], 'Brennock Weir'))),
vals AS (
  SELECT doc_id, fetched_at, name,
    list_filter(list_transform(list_filter(rest, lambda c: contains(c, 'ML')),
                               lambda c: TRY_CAST(regexp_replace(c, '[\s,]|ML', '', 'g') AS DOUBLE)), lambda v: v IS NOT NULL)[1] AS volume_ml,
    list_filter(list_transform(list_filter(rest, lambda c: contains(c, '%')),
                               lambda c: TRY_CAST(regexp_replace(replace(c, '%', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)), lambda v: v IS NOT NULL)[1] AS percent_full
  FROM kept)
SELECT doc_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, name, volume_ml, percent_full,
  CASE WHEN percent_full <= 19 THEN '#FF0000' WHEN percent_full <= 49 THEN '#FF8C00'
       WHEN percent_full <= 70 THEN '#4169E1' ELSE '#006400' END AS colour
FROM vals WHERE volume_ml IS NOT NULL AND percent_full IS NOT NULL
