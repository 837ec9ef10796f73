-- Numeric loan_apps columns (label included, id removed) as double with NaN as NULL.
SELECT if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), CAST(target AS DOUBLE) AS target FROM loan_apps
