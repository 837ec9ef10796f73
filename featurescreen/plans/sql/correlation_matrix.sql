-- Pearson correlation of every ordered pair of non-constant numeric loan_apps features over
-- pairwise complete labelled rows; NULL without variance.
WITH base AS (
  SELECT row_number() OVER () AS rid, if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE)
  FROM loan_apps WHERE target IN (0, 1)
), long AS (
  SELECT rid, feature, value FROM base UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (rid))))
), feats AS (
  SELECT feature FROM long GROUP BY feature HAVING COUNT(DISTINCT value) <> 1
), l AS (
  SELECT * FROM long WHERE feature IN (SELECT feature FROM feats)
), pairs AS (
  SELECT a.feature AS feature_1, b.feature AS feature_2, corr(a.value, b.value) AS r,
         var_pop(a.value) AS va, var_pop(b.value) AS vb, COUNT(*) AS n
  FROM l a JOIN l b ON a.rid = b.rid AND a.feature <> b.feature
  WHERE a.value IS NOT NULL AND b.value IS NOT NULL
  GROUP BY a.feature, b.feature
), allp AS (
  SELECT a.feature AS feature_1, b.feature AS feature_2 FROM feats a, feats b WHERE a.feature <> b.feature
)
SELECT allp.feature_1, allp.feature_2,
       CASE WHEN p.n >= 2 AND p.va > 0 AND p.vb > 0 AND NOT isnan(p.r) THEN greatest(-1.0, least(1.0, p.r)) END AS corr
FROM allp LEFT JOIN pairs p ON allp.feature_1 = p.feature_1 AND allp.feature_2 = p.feature_2
