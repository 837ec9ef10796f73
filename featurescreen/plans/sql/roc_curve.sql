-- ROC points of policy_score per dataset at every distinct score.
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
SELECT dataset, score AS threshold, (cum_n - cum_p) / (NN - BB) AS fpr, cum_p / BB AS tpr FROM rk
