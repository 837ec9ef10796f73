-- Numeric loan_apps features as double with NULL and NaN replaced by -9999; the label unfilled.
SELECT coalesce(if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), -9999), CAST(target AS DOUBLE) AS target FROM loan_apps
