-- Rows, numeric column count, positives and base rate of train (loan_apps) and oot (oot_apps).
SELECT 'train' AS dataset, CAST(COUNT(*) AS BIGINT) AS n_rows, 26 AS n_cols, CAST(COUNT(*) FILTER (WHERE target = 1) AS BIGINT) AS n_pos,
       COUNT(*) FILTER (WHERE target = 1) / COUNT(*) AS base_rate FROM loan_apps
UNION ALL
SELECT 'oot', CAST(COUNT(*) AS BIGINT), 26, CAST(COUNT(*) FILTER (WHERE target = 1) AS BIGINT),
       COUNT(*) FILTER (WHERE target = 1) / COUNT(*) FROM oot_apps
