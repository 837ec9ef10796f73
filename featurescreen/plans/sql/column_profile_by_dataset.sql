-- Per dataset (train = loan_apps, oot = oot_apps) and numeric column: rows, missing, distinct,
-- min, median (smallest v with count(<= v) * 2 >= n), max and mean.
WITH st AS (
  SELECT 'train' AS dataset, CAST(target AS DOUBLE) AS target, if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE) FROM loan_apps
  UNION ALL BY NAME
  SELECT 'oot' AS dataset, CAST(target AS DOUBLE) AS target, if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes, promo_code))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes, promo_code))::DOUBLE) FROM oot_apps
), nl AS (
  SELECT dataset, feature, value FROM st UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (dataset))))
), vc AS (
  SELECT dataset, feature, value, COUNT(*) AS c FROM nl WHERE value IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, SUM(c) OVER (PARTITION BY dataset, feature ORDER BY value ROWS UNBOUNDED PRECEDING) AS cum,
         SUM(c) OVER (PARTITION BY dataset, feature) AS n FROM vc
), med AS (
  SELECT dataset, feature, MIN(value) FILTER (WHERE cum * 2 >= n) AS median FROM r GROUP BY ALL
), s AS (
  SELECT dataset, feature, COUNT(*) AS n_rows, COUNT(value) AS n_present, COUNT(DISTINCT value) AS n_unique,
         MIN(value) AS min, MAX(value) AS max, AVG(value) AS mean FROM nl GROUP BY ALL
)
SELECT s.dataset, s.feature, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_rows - n_present AS BIGINT) AS n_missing,
       (n_rows - n_present) / n_rows AS missing_rate, CAST(n_unique AS BIGINT) AS n_unique, min, median, max, mean
FROM s LEFT JOIN med ON s.dataset = med.dataset AND s.feature = med.feature
