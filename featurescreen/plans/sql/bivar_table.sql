-- Each feature's bins in train and oot: row share and positive rate beside each dataset's base rate.
WITH tr AS (
  SELECT 'train' AS dataset, target, if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE) FROM loan_apps WHERE target IN (0, 1)
), oo AS (
  SELECT 'oot' AS dataset, target, if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes, promo_code))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes, promo_code))::DOUBLE) FROM oot_apps WHERE target IN (0, 1)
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
, ivs AS (SELECT feature, COUNT(DISTINCT dataset) AS k, SUM(bin_iv) FILTER (WHERE dataset = 'train') AS train_iv FROM w GROUP BY feature)
, rk AS (SELECT feature, CAST(row_number() OVER (ORDER BY train_iv DESC, feature) AS INTEGER) AS rank FROM ivs WHERE k = 2)
, br AS (SELECT dataset, SUM(n_pos) / SUM(n) AS base_rate FROM w WHERE feature = (SELECT min(feature) FROM w) GROUP BY dataset)
, keys AS (SELECT DISTINCT feature, bin FROM w)
SELECT k.feature, k.bin, rk.rank, coalesce(t.share, 0) AS train_share, t.pos_rate AS train_pos_rate,
       coalesce(o.share, 0) AS oot_share, o.pos_rate AS oot_pos_rate,
       (SELECT base_rate FROM br WHERE dataset = 'train') AS train_base_rate, (SELECT base_rate FROM br WHERE dataset = 'oot') AS oot_base_rate
FROM keys k JOIN rk ON k.feature = rk.feature
LEFT JOIN w t ON t.dataset = 'train' AND t.feature = k.feature AND t.bin = k.bin
LEFT JOIN w o ON o.dataset = 'oot' AND o.feature = k.feature AND o.bin = k.bin
