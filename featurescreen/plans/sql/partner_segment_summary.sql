-- Rows, labelled rows, bad rate, lift and row share per partner type and dataset; direct and unknown apart.
WITH apps AS (
  SELECT 'train' AS dataset, partner_id, target FROM loan_apps
  UNION ALL SELECT 'oot', partner_id, target FROM oot_apps
), seg AS (
  SELECT a.dataset, CASE WHEN a.partner_id IS NULL THEN 'direct' WHEN p.partner_id IS NULL THEN 'unknown' ELSE p.partner_type END AS segment,
         a.target
  FROM apps a LEFT JOIN partners p ON a.partner_id = p.partner_id
), g AS (
  SELECT dataset, segment, CAST(COUNT(*) AS BIGINT) AS n_rows,
         CAST(COUNT(*) FILTER (WHERE target IN (0, 1)) AS BIGINT) AS n_labelled,
         CAST(COUNT(*) FILTER (WHERE target = 1) AS BIGINT) AS n_pos
  FROM seg GROUP BY dataset, segment
)
SELECT dataset, segment, n_rows, n_labelled, n_pos,
       CASE WHEN n_labelled > 0 THEN n_pos / n_labelled END AS bad_rate,
       (CASE WHEN n_labelled > 0 THEN n_pos / n_labelled END)
         / (SUM(n_pos) OVER (PARTITION BY dataset) / SUM(n_labelled) OVER (PARTITION BY dataset)) AS lift,
       n_rows / SUM(n_rows) OVER (PARTITION BY dataset) AS row_share
FROM g
