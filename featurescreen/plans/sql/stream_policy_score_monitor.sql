-- Monthly policy_score calibration of loan_apps: mean score of scored rows against the observed bad rate.
WITH r AS (
  SELECT date_trunc('month', CAST(applied_at AT TIME ZONE 'UTC' AS DATE)) AS month, target,
         CASE WHEN policy_score IS NULL OR isnan(policy_score) THEN NULL ELSE policy_score END AS s
  FROM loan_apps
)
SELECT CAST(month AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(s) AS BIGINT) AS n_scored,
       AVG(s) AS mean_score,
       CAST(COUNT(s) FILTER (WHERE target IN (0, 1)) AS BIGINT) AS n_labelled,
       CAST(COUNT(s) FILTER (WHERE target = 1) AS BIGINT) AS n_pos,
       SUM(s) FILTER (WHERE target IN (0, 1)) AS expected_pos,
       CASE WHEN COUNT(s) FILTER (WHERE target IN (0, 1)) > 0
            THEN COUNT(s) FILTER (WHERE target = 1) / COUNT(s) FILTER (WHERE target IN (0, 1)) END AS observed_rate
FROM r GROUP BY month
