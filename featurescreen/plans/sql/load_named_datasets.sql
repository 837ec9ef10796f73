-- train (loan_apps) and oot (oot_apps) stacked, cut to train's numeric columns, as double.
SELECT 'train' AS dataset, app_id, if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), CAST(target AS DOUBLE) AS target FROM loan_apps
UNION ALL
SELECT 'oot', app_id, if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes, promo_code))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes, promo_code))::DOUBLE), CAST(target AS DOUBLE) FROM oot_apps
