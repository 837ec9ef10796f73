-- Input checks of train (loan_apps) and oot (oot_apps): label values, class presence, missing and
-- retyped numeric columns (term_months is double in oot), rows holding NaN in a double column.
WITH t AS (
  SELECT COUNT(*) FILTER (WHERE target IS NOT NULL AND target NOT IN (0, 1)) AS lv,
         2 - (COUNT(*) FILTER (WHERE target = 0) > 0)::INT - (COUNT(*) FILTER (WHERE target = 1) > 0)::INT AS bc,
         COUNT(*) FILTER (WHERE isnan(annual_income) OR isnan(loan_amount) OR isnan(installment) OR isnan(debt_to_income)
                          OR isnan(revolving_util) OR isnan(employment_years) OR isnan(collateral_value)
                          OR isnan(ext_fraud_score) OR isnan(policy_score)) AS nv
  FROM loan_apps
), o AS (
  SELECT COUNT(*) FILTER (WHERE target IS NOT NULL AND target NOT IN (0, 1)) AS lv,
         2 - (COUNT(*) FILTER (WHERE target = 0) > 0)::INT - (COUNT(*) FILTER (WHERE target = 1) > 0)::INT AS bc,
         COUNT(*) FILTER (WHERE isnan(annual_income) OR isnan(loan_amount) OR isnan(term_months) OR isnan(installment)
                          OR isnan(debt_to_income) OR isnan(revolving_util) OR isnan(employment_years)
                          OR isnan(collateral_value) OR isnan(ext_fraud_score) OR isnan(policy_score)) AS nv
  FROM oot_apps
), tn AS (
  SELECT column_name, data_type FROM information_schema.columns
  WHERE table_name = 'loan_apps' AND column_name <> 'app_id'
    AND (data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE', 'BOOLEAN') OR data_type LIKE 'DECIMAL%')
), oc AS (
  SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'oot_apps'
), sch AS (
  SELECT COUNT(*) FILTER (WHERE oc.column_name IS NULL) AS miss,
         COUNT(*) FILTER (WHERE oc.data_type <> tn.data_type) AS chg
  FROM tn LEFT JOIN oc ON tn.column_name = oc.column_name
), c AS (
  SELECT 'train' AS dataset, 'label_values' AS "check", lv AS n_bad FROM t
  UNION ALL SELECT 'train', 'both_classes', bc FROM t
  UNION ALL SELECT 'train', 'missing_columns', 0 FROM t
  UNION ALL SELECT 'train', 'type_changes', 0 FROM t
  UNION ALL SELECT 'train', 'nan_values', nv FROM t
  UNION ALL SELECT 'oot', 'label_values', lv FROM o
  UNION ALL SELECT 'oot', 'both_classes', bc FROM o
  UNION ALL SELECT 'oot', 'missing_columns', miss FROM sch
  UNION ALL SELECT 'oot', 'type_changes', chg FROM sch
  UNION ALL SELECT 'oot', 'nan_values', nv FROM o
)
SELECT dataset, "check", CAST(n_bad AS BIGINT) AS n_bad, n_bad = 0 AS passed FROM c
