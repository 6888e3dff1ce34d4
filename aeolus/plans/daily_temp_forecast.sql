-- Next-day mean temperature per station from the last 60 days of UTC daily means: pooled
-- within-weekday slope with the target weekday's means (14+ days), else a straight line;
-- band +/- 1.2816 residual standard deviations.
WITH obs AS (
  SELECT DISTINCT station_id, dateTime,
    CASE WHEN isnan(outTemp) THEN NULL ELSE outTemp END AS outTemp,
    CASE WHEN isnan(barometer) THEN NULL ELSE barometer END AS barometer
  FROM archive WHERE dateTime >= 1735689600 - 60 * 86400),
daily AS (
  SELECT station_id, CAST(make_timestamp(dateTime * 1000000) AS DATE) AS date,
    (avg(outTemp) - 32) * 5 / 9 AS y
  FROM obs GROUP BY ALL
  HAVING avg(outTemp) IS NOT NULL AND avg(barometer) IS NOT NULL),
d AS (SELECT station_id, date, y, CAST(date - DATE '1970-01-01' AS DOUBLE) AS t, dayofweek(date) AS wd FROM daily),
whole AS (
  SELECT station_id, count(*) AS n, max(date) AS last, regr_sxx(y, t) AS sxx, regr_sxy(y, t) AS sxy,
    regr_syy(y, t) AS syy, avg(t) AS tm, avg(y) AS ym
  FROM d GROUP BY station_id),
groups AS (
  SELECT station_id, wd, count(*) AS gn, avg(t) AS gt, avg(y) AS gy,
    coalesce(regr_sxx(y, t), 0) AS gsxx, coalesce(regr_sxy(y, t), 0) AS gsxy, coalesce(regr_syy(y, t), 0) AS gsyy
  FROM d GROUP BY ALL),
pooled AS (
  SELECT station_id, sum(gsxx) AS wsxx, sum(gsxy) AS wsxy, sum(gsyy) AS wsyy, count(*) AS k
  FROM groups GROUP BY station_id),
target AS (
  SELECT w.*, p.wsxx, p.wsxy, p.wsyy, p.k, CAST(w.last + 1 AS DATE) AS date,
    CAST(w.last + 1 - DATE '1970-01-01' AS DOUBLE) AS t1, dayofweek(CAST(w.last + 1 AS DATE)) AS wd
  FROM whole w JOIN pooled p USING (station_id)),
fit AS (
  SELECT t.*, g.gn, g.gt, g.gy,
    CASE WHEN n >= 14 THEN wsxy / nullif(wsxx, 0) ELSE sxy / nullif(sxx, 0) END AS b
  FROM target t LEFT JOIN groups g USING (station_id, wd)),
fc AS (
  SELECT station_id, date,
    CASE WHEN n >= 14 AND gn IS NOT NULL THEN gy + b * (t1 - gt) ELSE ym + (sxy / sxx) * (t1 - tm) END AS forecast,
    CASE WHEN n >= 14 THEN n - k - 1 ELSE n - 2 END AS denom,
    CASE WHEN n >= 14 THEN wsyy - b * wsxy ELSE syy - b * sxy END AS sse
  FROM fit
  WHERE n >= 2 AND (CASE WHEN n >= 14 THEN wsxx ELSE sxx END) <> 0)
SELECT station_id, date, forecast,
  forecast - 1.2816 * CASE WHEN denom > 0 THEN sqrt(greatest(sse / denom, 0)) END AS lower,
  forecast + 1.2816 * CASE WHEN denom > 0 THEN sqrt(greatest(sse / denom, 0)) END AS upper
FROM fc
