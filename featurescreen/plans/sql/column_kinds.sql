-- Kind of every loan_apps column except app_id: text, or continuous above 10 distinct values.
WITH num AS (SELECT CAST(target AS DOUBLE) AS target, if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE) FROM loan_apps),
nl AS (SELECT feature, value FROM num UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))),
ns AS (SELECT feature, COUNT(DISTINCT value) AS u FROM nl GROUP BY feature),
txt AS (SELECT CAST(COLUMNS(* EXCLUDE (app_id, cust_id, partner_id, age, annual_income, loan_amount, term_months, installment, rate_offered, debt_to_income, revolving_util, n_inquiries_6m, n_inquiries_12m, n_open_accounts, months_since_delinq, max_dpd_12m, bureau_score, n_devices, is_homeowner, has_guarantor, employment_years, api_version, collateral_value, ext_fraud_score, policy_score, dpd_m3, target)) AS VARCHAR) FROM loan_apps),
tl AS (SELECT feature, value FROM txt UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))),
ts AS (SELECT feature, COUNT(DISTINCT value) AS u FROM tl GROUP BY feature)
SELECT feature, CASE WHEN u > 10 THEN 'continuous' ELSE 'categorical' END AS kind, CAST(u AS BIGINT) AS n_unique FROM ns
UNION ALL
SELECT feature, 'text', CAST(u AS BIGINT) FROM ts
