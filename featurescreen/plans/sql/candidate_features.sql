-- Numeric loan_apps features that are neither constant nor at least 80% missing, numbered by name.
WITH num AS (SELECT if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE) FROM loan_apps),
nl AS (SELECT feature, value FROM num UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))),
c AS (SELECT feature FROM nl GROUP BY feature HAVING COUNT(DISTINCT value) <> 1 AND (COUNT(*) - COUNT(value)) / COUNT(*) < 0.8)
SELECT feature, CAST(row_number() OVER (ORDER BY feature) AS INTEGER) AS position FROM c
