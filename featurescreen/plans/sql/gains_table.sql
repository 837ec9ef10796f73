-- Twenty equal-frequency policy_score bands per dataset, ties together, with precision, recall and lift.
WITH rows AS (
  SELECT 'train' AS dataset, policy_score AS score, target FROM loan_apps
  WHERE target IN (0, 1) AND policy_score IS NOT NULL AND NOT isnan(policy_score)
  UNION ALL
  SELECT 'oot', policy_score, target FROM oot_apps
  WHERE target IN (0, 1) AND policy_score IS NOT NULL AND NOT isnan(policy_score)
), sc AS (
  SELECT dataset, score, CAST(COUNT(*) AS BIGINT) AS n, CAST(SUM(target) AS BIGINT) AS n_pos FROM rows GROUP BY dataset, score
), rk AS (
  SELECT *, CAST(SUM(n) OVER (PARTITION BY dataset ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cum_n,
         CAST(SUM(n_pos) OVER (PARTITION BY dataset ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cum_p,
         CAST(SUM(n) OVER (PARTITION BY dataset) AS BIGINT) AS NN, CAST(SUM(n_pos) OVER (PARTITION BY dataset) AS BIGINT) AS BB
  FROM sc
)
, banded AS (
  SELECT *, CAST(((cum_n - n) * 20) // NN + 1 AS INTEGER) AS band FROM rk
), g AS (
  SELECT dataset, band, any_value(NN) AS NN, any_value(BB) AS BB, min(score) AS min_score, max(score) AS max_score,
         CAST(SUM(n) AS BIGINT) AS n, CAST(SUM(n_pos) AS BIGINT) AS n_pos FROM banded GROUP BY dataset, band
), gains AS (
  SELECT dataset, band, min_score, max_score, n, n_pos, n_pos / n AS precision, n_pos / BB AS recall,
         (n_pos / n) / (BB / NN) AS lift,
         CAST(SUM(n) OVER (PARTITION BY dataset ORDER BY band) AS BIGINT) AS cum_n,
         CAST(SUM(n_pos) OVER (PARTITION BY dataset ORDER BY band) AS BIGINT) AS cum_pos, NN, BB
  FROM g
), gt AS (
  SELECT dataset, band, min_score, max_score, n, n_pos, precision, recall, lift, cum_n, cum_pos,
         cum_pos / cum_n AS cum_precision, cum_pos / BB AS cum_recall, (cum_pos / cum_n) / (BB / NN) AS cum_lift, NN, BB
  FROM gains
)
SELECT dataset, band, min_score, max_score, n, n_pos, precision, recall, lift, cum_n, cum_pos, cum_precision, cum_recall, cum_lift FROM gt
