-- The tag-effect table of loan_apps as a stream keeps it: per value of features with at most 5 values
-- once NULL and NaN are filled with -9999, over labelled rows.
WITH base AS (
  SELECT target, coalesce(if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), -9999)
  FROM loan_apps WHERE target IN (0, 1)
), long AS (
  SELECT target, feature, value FROM base UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (target))))
), c AS (
  SELECT feature, value, CAST(COUNT(*) AS BIGINT) AS n, CAST(SUM(target) AS BIGINT) AS n_pos FROM long GROUP BY feature, value
), f AS (
  SELECT feature, COUNT(*) AS k, SUM(n) AS NN, SUM(n_pos) AS BB FROM c GROUP BY feature
)
SELECT c.feature, c.value, c.n, c.n_pos, c.n / NN AS hit_rate, c.n_pos / c.n AS precision, c.n_pos / BB AS recall,
       BB / NN AS base_rate, (c.n_pos / c.n) / (BB / NN) AS lift
FROM c JOIN f ON c.feature = f.feature WHERE f.k <= 5
