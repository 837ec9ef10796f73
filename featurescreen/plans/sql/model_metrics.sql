-- AUC (ties half), KS and metrics at score >= 0.5 of policy_score per dataset.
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
, ak AS (
  SELECT dataset, any_value(NN) AS n, any_value(BB) AS n_pos,
         SUM(n_pos * ((NN - BB) - (cum_n - cum_p) + 0.5 * (n - n_pos))) / (any_value(BB) * (any_value(NN) - any_value(BB))) AS auc,
         max(abs(cum_p / BB - (cum_n - cum_p) / (NN - BB))) AS ks
  FROM rk GROUP BY dataset
), th AS (
  SELECT dataset,
         SUM(CASE WHEN score >= 0.5 THEN n_pos ELSE 0 END) AS tp,
         SUM(CASE WHEN score >= 0.5 THEN n ELSE 0 END) AS pp,
         SUM(CASE WHEN score < 0.5 THEN n - n_pos ELSE 0 END) AS tn
  FROM sc GROUP BY dataset
), m AS (
  SELECT ak.*, (tp + tn) / n AS accuracy, CASE WHEN pp > 0 THEN tp / pp END AS precision, tp / n_pos AS recall
  FROM ak JOIN th ON ak.dataset = th.dataset
)
SELECT dataset, n, n_pos, auc, ks, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM m
