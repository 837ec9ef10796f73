-- Information value of every numeric loan_apps feature on ten equal-frequency bins over labelled rows.
WITH base AS (
  SELECT target, if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE)
  FROM loan_apps WHERE target IN (0, 1)
), long AS (
  SELECT target, feature, value FROM base UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (target))))
), usable AS (
  SELECT feature, value, CAST(COUNT(*) AS BIGINT) AS w FROM long
  WHERE value IS NOT NULL AND value <> -9999 GROUP BY feature, value
), ranked AS (
  SELECT feature, value, w,
         CAST(SUM(w) OVER (PARTITION BY feature ORDER BY value ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cum,
         CAST(SUM(w) OVER (PARTITION BY feature) AS BIGINT) AS n,
         COUNT(*) OVER (PARTITION BY feature) AS nd,
         MAX(value) OVER (PARTITION BY feature) AS vmax
  FROM usable
), cut_rows AS (
  SELECT feature, list_sort(list(value)) AS cuts FROM ranked
  WHERE value < vmax AND (nd <= 10 OR ((cum - w) * 10) // n + 1 <= least((cum * 10) // n, 9))
  GROUP BY feature
), cuts AS (
  SELECT f.feature, coalesce(c.cuts, []::DOUBLE[]) AS cuts
  FROM (SELECT DISTINCT feature FROM long) f LEFT JOIN cut_rows c ON f.feature = c.feature
), binned AS (
  SELECT l.feature, l.target,
         CASE WHEN l.value IS NULL OR l.value = -9999 THEN -1
              ELSE len(list_filter(c.cuts, lambda x: x < l.value)) END AS bin
  FROM long l JOIN cuts c ON l.feature = c.feature
), g AS (
  SELECT feature, bin, CAST(SUM(target) AS BIGINT) AS p, CAST(COUNT(*) - SUM(target) AS BIGINT) AS q
  FROM binned GROUP BY feature, bin
), tot AS (
  SELECT feature, SUM(p) AS B, SUM(q) AS G FROM g GROUP BY feature
), iv AS (
  SELECT g.feature,
         SUM((CASE WHEN p = 0 THEN 0.5 ELSE p END / B - CASE WHEN q = 0 THEN 0.5 ELSE q END / G)
             * ln((CASE WHEN p = 0 THEN 0.5 ELSE p END / B) / (CASE WHEN q = 0 THEN 0.5 ELSE q END / G))) AS iv
  FROM g JOIN tot ON g.feature = tot.feature GROUP BY g.feature
)
SELECT feature, iv, printf('%.3f', iv) AS iv_text FROM iv
