-- loan_apps columns (id excluded) whose share of NULL, or NaN in double columns, is at least 0.8.
WITH num AS (SELECT CAST(target AS DOUBLE) AS target, if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE) FROM loan_apps),
nl AS (SELECT feature, value FROM num UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))),
txt AS (SELECT CAST(COLUMNS(* EXCLUDE (app_id, cust_id, partner_id, age, annual_income, loan_amount, term_months, installment, rate_offered, debt_to_income, revolving_util, n_inquiries_6m, n_inquiries_12m, n_open_accounts, months_since_delinq, max_dpd_12m, bureau_score, n_devices, is_homeowner, has_guarantor, employment_years, api_version, collateral_value, ext_fraud_score, policy_score, dpd_m3, target)) AS VARCHAR) FROM loan_apps),
tl AS (SELECT feature, value FROM txt UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))),
m AS (
  SELECT feature, (COUNT(*) - COUNT(value)) / COUNT(*) AS missing_rate FROM nl GROUP BY feature
  UNION ALL
  SELECT feature, (COUNT(*) - COUNT(value)) / COUNT(*) FROM tl GROUP BY feature
)
SELECT feature, missing_rate FROM m WHERE missing_rate >= 0.8
