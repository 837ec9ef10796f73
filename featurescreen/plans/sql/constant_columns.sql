-- Numeric loan_apps features with exactly one distinct non-missing value, and that value.
WITH num AS (SELECT if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE) FROM loan_apps),
nl AS (SELECT feature, value FROM num UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*))))
SELECT feature, MIN(value) AS value FROM nl GROUP BY feature HAVING COUNT(DISTINCT value) = 1
