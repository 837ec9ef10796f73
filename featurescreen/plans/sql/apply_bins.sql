-- Every oot_apps row's feature values in the equal-frequency bins fitted on labelled loan_apps rows.
WITH tr AS (
  SELECT 'train' AS dataset, target, if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE) FROM loan_apps WHERE target IN (0, 1)
), oo AS (
  SELECT 'oot' AS dataset, target, if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes, promo_code))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes, promo_code))::DOUBLE) FROM oot_apps WHERE false
), st AS (
  SELECT * FROM tr UNION ALL BY NAME SELECT * FROM oo
), long AS (
  SELECT dataset, target, feature, value FROM st UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, target))))
), usable AS (
  SELECT feature, value, CAST(COUNT(*) AS BIGINT) AS w FROM long
  WHERE dataset = 'train' AND value IS NOT NULL AND value <> -9999 GROUP BY feature, value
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
), oot AS (
  SELECT app_id, if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes, promo_code))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes, promo_code))::DOUBLE) FROM oot_apps
), ol AS (
  SELECT app_id, feature, value FROM oot UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (app_id))))
)
SELECT ol.app_id, ol.feature, ol.value,
       CAST(CASE WHEN ol.value IS NULL OR ol.value = -9999 THEN -1 ELSE len(list_filter(c.cuts, lambda x: x < ol.value)) END AS INTEGER) AS bin
FROM ol JOIN cuts c ON ol.feature = c.feature
