-- One summary row per loan_apps column except app_id: type, kind, missing, distinct values and
-- numeric statistics with exact quartiles (smallest v with count(<= v) * 4 >= k * n).
WITH num AS (
  SELECT CAST(target AS DOUBLE) AS target, if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE) FROM loan_apps
), nl AS (
  SELECT feature, value FROM num UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
), vc AS (
  SELECT feature, value, COUNT(*) AS c FROM nl GROUP BY feature, value
), r AS (
  SELECT feature, value, c, SUM(c) OVER (PARTITION BY feature ORDER BY value ROWS UNBOUNDED PRECEDING) AS cum,
         SUM(c) OVER (PARTITION BY feature) AS n
  FROM vc WHERE value IS NOT NULL
), q AS (
  SELECT feature,
         MIN(value) FILTER (WHERE cum * 4 >= 1 * n) AS q25,
         MIN(value) FILTER (WHERE cum * 4 >= 2 * n) AS median,
         MIN(value) FILTER (WHERE cum * 4 >= 3 * n) AS q75
  FROM r GROUP BY feature
), ns AS (
  SELECT feature, COUNT(*) AS n_rows, COUNT(value) AS n_present, COUNT(DISTINCT value) AS n_unique,
         MIN(value) AS min, MAX(value) AS max, AVG(value) AS mean, STDDEV_SAMP(value) AS stddev
  FROM nl GROUP BY feature
), txt AS (
  SELECT CAST(COLUMNS(* EXCLUDE (app_id, cust_id, partner_id, age, annual_income, loan_amount, term_months, installment, rate_offered, debt_to_income, revolving_util, n_inquiries_6m, n_inquiries_12m, n_open_accounts, months_since_delinq, max_dpd_12m, bureau_score, n_devices, is_homeowner, has_guarantor, employment_years, api_version, collateral_value, ext_fraud_score, policy_score, dpd_m3, target)) AS VARCHAR) FROM loan_apps
), tl AS (
  SELECT feature, value FROM txt UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
), ts AS (
  SELECT feature, COUNT(*) AS n_rows, COUNT(value) AS n_present, COUNT(DISTINCT value) AS n_unique FROM tl GROUP BY feature
), types AS (
  SELECT column_name AS feature,
         CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TINYINT' THEN 'tinyint'
              WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
              WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(replace(data_type, ' ', '')) END AS dtype
  FROM information_schema.columns WHERE table_name = 'loan_apps' AND column_name <> 'app_id'
)
SELECT t.feature, t.dtype, CASE WHEN n.feature IS NULL THEN 'text' WHEN n.n_unique > 10 THEN 'continuous' ELSE 'categorical' END AS kind,
       CAST(coalesce(n.n_rows, x.n_rows) AS BIGINT) AS n_rows,
       CAST(coalesce(n.n_rows - n.n_present, x.n_rows - x.n_present) AS BIGINT) AS n_missing,
       coalesce(n.n_rows - n.n_present, x.n_rows - x.n_present) / coalesce(n.n_rows, x.n_rows) AS missing_rate,
       CAST(coalesce(n.n_unique, x.n_unique) AS BIGINT) AS n_unique,
       n.min, q.q25, q.median, q.q75, n.max, n.mean, n.stddev
FROM types t LEFT JOIN ns n ON t.feature = n.feature LEFT JOIN q ON t.feature = q.feature LEFT JOIN ts x ON t.feature = x.feature
