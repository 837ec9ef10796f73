-- Seeded stratified 70/30 split of loan_apps (md5('42:' || app_id) within each label class), bins
-- fitted on train's labelled rows and applied to test, IV per dataset and feature with train's rank.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY coalesce(CAST(target AS VARCHAR), 'null') ORDER BY md5('42:' || CAST(app_id AS VARCHAR)), app_id) AS rn,
         COUNT(*) OVER (PARTITION BY coalesce(CAST(target AS VARCHAR), 'null')) AS cnt
  FROM loan_apps
), st AS (
  SELECT CASE WHEN rn <= floor(cnt * 0.3 + 0.5) THEN 'test' ELSE 'train' END AS dataset, target, if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes, rn, cnt))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes, rn, cnt))::DOUBLE)
  FROM r WHERE target IN (0, 1)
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
), binned AS (
  SELECT l.dataset, l.feature, l.target, c.cuts,
         CASE WHEN l.value IS NULL OR l.value = -9999 THEN -1
              ELSE len(list_filter(c.cuts, lambda x: x < l.value)) END AS bin
  FROM long l JOIN cuts c ON l.feature = c.feature
), g AS (
  SELECT dataset, feature, bin, any_value(cuts) AS cuts, CAST(COUNT(*) AS BIGINT) AS n,
         CAST(SUM(target) AS BIGINT) AS n_pos, CAST(COUNT(*) - SUM(target) AS BIGINT) AS n_neg
  FROM binned GROUP BY dataset, feature, bin
), tot AS (
  SELECT dataset, feature, SUM(n_pos) AS B, SUM(n_neg) AS G FROM g GROUP BY dataset, feature
), w AS (
  SELECT g.dataset, g.feature, g.bin,
         CASE WHEN g.bin <= 0 THEN NULL ELSE g.cuts[g.bin] END AS lo,
         CASE WHEN g.bin < 0 THEN NULL ELSE g.cuts[g.bin + 1] END AS hi,
         g.n, g.n_pos, g.n_neg, g.n / (B + G) AS share, g.n_pos / g.n AS pos_rate,
         ln((CASE WHEN n_pos = 0 THEN 0.5 ELSE n_pos END / B) / (CASE WHEN n_neg = 0 THEN 0.5 ELSE n_neg END / G)) AS woe,
         (CASE WHEN n_pos = 0 THEN 0.5 ELSE n_pos END / B - CASE WHEN n_neg = 0 THEN 0.5 ELSE n_neg END / G)
           * ln((CASE WHEN n_pos = 0 THEN 0.5 ELSE n_pos END / B) / (CASE WHEN n_neg = 0 THEN 0.5 ELSE n_neg END / G)) AS bin_iv
  FROM g JOIN tot ON g.dataset = tot.dataset AND g.feature = tot.feature
)
, per AS (SELECT dataset, feature, CAST(SUM(n) AS BIGINT) AS n, CAST(SUM(n_pos) AS BIGINT) AS n_pos, SUM(bin_iv) AS iv FROM w GROUP BY ALL)
, rk AS (SELECT feature, CAST(row_number() OVER (ORDER BY iv DESC, feature) AS INTEGER) AS train_rank FROM per WHERE dataset = 'train')
SELECT per.dataset, per.feature, per.n, per.n_pos, per.iv, rk.train_rank FROM per JOIN rk ON per.feature = rk.feature
