-- Greedy correlation pruning of loan_apps features that pass the IV floor: visit by IV, keep unless
-- |corr| > 0.8 with a feature already kept; dropped_by names the earliest such kept feature.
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
), allrows AS (
  SELECT if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE) FROM loan_apps
), al AS (
  SELECT feature, value FROM allrows UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
), cand AS (
  SELECT feature FROM al GROUP BY feature HAVING COUNT(DISTINCT value) <> 1 AND (COUNT(*) - COUNT(value)) / COUNT(*) < 0.8
), floor_ AS (
  SELECT c.feature, iv.iv FROM cand c JOIN iv ON c.feature = iv.feature WHERE iv.iv >= 0.01
), lab AS (
  SELECT row_number() OVER () AS rid, if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE) FROM loan_apps WHERE target IN (0, 1)
), ll AS (
  SELECT rid, feature, value FROM lab UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (rid))))
  WHERE feature IN (SELECT feature FROM floor_)
), pr AS (
  SELECT a.feature AS f1, b.feature AS f2, corr(a.value, b.value) AS r, var_pop(a.value) AS va, var_pop(b.value) AS vb
  FROM ll a JOIN ll b ON a.rid = b.rid AND a.feature <> b.feature
  WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY a.feature, b.feature
), strong AS (
  SELECT f1, f2 FROM pr WHERE va > 0 AND vb > 0 AND abs(r) > 0.8
), ordered AS (
  SELECT feature, iv, CAST(row_number() OVER (ORDER BY iv DESC, feature) AS INTEGER) AS k FROM floor_
), walk AS (
  WITH RECURSIVE w(k, kept) AS (
    SELECT 0, []::VARCHAR[]
    UNION ALL
    SELECT w.k + 1,
           CASE WHEN (SELECT COUNT(*) FROM strong s JOIN ordered o ON s.f1 = o.feature
                      WHERE o.k = w.k + 1 AND list_contains(w.kept, s.f2)) > 0
                THEN w.kept
                ELSE list_append(w.kept, (SELECT feature FROM ordered o WHERE o.k = w.k + 1)) END
    FROM w WHERE w.k < (SELECT COUNT(*) FROM ordered)
  )
  SELECT kept FROM w ORDER BY k DESC LIMIT 1
), pruned AS (
  SELECT o.feature, o.iv, o.k, list_contains((SELECT kept FROM walk), o.feature) AS kept FROM ordered o
)
SELECT p.feature, p.iv, p.k AS visit_order, p.kept,
       CASE WHEN p.kept THEN NULL ELSE (
         SELECT o.feature FROM strong s JOIN ordered o ON s.f2 = o.feature
         WHERE s.f1 = p.feature AND list_contains((SELECT kept FROM walk), o.feature) ORDER BY o.k LIMIT 1) END AS dropped_by
FROM pruned p
