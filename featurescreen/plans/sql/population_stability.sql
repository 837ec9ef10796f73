-- Population stability index of each numeric feature from train (loan_apps) to oot (oot_apps) over all
-- rows, on train's ten equal-frequency bins (fitted on labelled rows) plus the missing bin; a bin
-- empty in one dataset counts as half a row there.
WITH tr AS (
  SELECT 'train' AS dataset, target, if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE) FROM loan_apps
), oo AS (
  SELECT 'oot' AS dataset, target, if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes, promo_code))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes, promo_code))::DOUBLE) FROM oot_apps
), st AS (
  SELECT * FROM tr UNION ALL BY NAME SELECT * FROM oo
), long AS (
  SELECT dataset, target, feature, value FROM st UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, target))))
), usable AS (
  SELECT feature, value, CAST(COUNT(*) AS BIGINT) AS w FROM long
  WHERE dataset = 'train' AND target IN (0, 1) AND value IS NOT NULL AND value <> -9999 GROUP BY feature, value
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
  SELECT l.dataset, l.feature,
         CASE WHEN l.value IS NULL OR l.value = -9999 THEN -1 ELSE len(list_filter(c.cuts, lambda x: x < l.value)) END AS bin
  FROM long l JOIN cuts c ON l.feature = c.feature
), g AS (
  SELECT feature, bin, COUNT(*) FILTER (WHERE dataset = 'train') AS a, COUNT(*) FILTER (WHERE dataset = 'oot') AS b
  FROM binned GROUP BY feature, bin
), s AS (
  SELECT feature, bin, CASE WHEN a = 0 THEN 0.5 ELSE a END / SUM(a) OVER (PARTITION BY feature) AS p,
         CASE WHEN b = 0 THEN 0.5 ELSE b END / SUM(b) OVER (PARTITION BY feature) AS q
  FROM g
), psi AS (
  SELECT feature, SUM((q - p) * ln(q / p)) AS psi, CAST(COUNT(*) AS INTEGER) AS n_bins FROM s GROUP BY feature
)
SELECT feature, psi, n_bins, CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'watch' ELSE 'shift' END AS stability FROM psi
