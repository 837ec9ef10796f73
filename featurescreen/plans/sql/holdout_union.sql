-- oot_apps rows cut to train's numeric features, as double, NULL and NaN filled with -9999.
SELECT 'oot' AS dataset, app_id, coalesce(if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes, promo_code))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes, promo_code))::DOUBLE), -9999) FROM oot_apps
