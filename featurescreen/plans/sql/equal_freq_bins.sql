-- Ten equal-frequency cuts per numeric loan_apps feature over labelled rows; NULL, NaN and -9999 apart.
WITH base AS (
  SELECT target, if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE)
  FROM loan_apps WHERE target IN (0, 1)
), long AS (
  SELECT feature, value FROM base UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (target))))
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
), cuts AS (
  SELECT feature, list_sort(list(value)) AS cuts FROM ranked
  WHERE value < vmax AND (nd <= 10 OR ((cum - w) * 10) // n + 1 <= least((cum * 10) // n, 9))
  GROUP BY feature
), feats AS (SELECT DISTINCT feature FROM long)
SELECT f.feature, coalesce(c.cuts, []::DOUBLE[]) AS cuts, CAST(len(coalesce(c.cuts, []::DOUBLE[])) + 1 AS INTEGER) AS n_bins
FROM feats f LEFT JOIN cuts c ON f.feature = c.feature
