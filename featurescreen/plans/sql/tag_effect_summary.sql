-- Number of tag features of loan_apps (at most 5 values once missing is -9999, labelled rows), how
-- many have a value with lift above 1 (n_pos * N > B * n), and the base rate.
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
, tags AS (
  SELECT c.feature, MAX(CASE WHEN c.n_pos * f.NN > f.BB * c.n THEN 1 ELSE 0 END) AS up
  FROM c JOIN f ON c.feature = f.feature WHERE f.k <= 5 GROUP BY c.feature
), totals AS (
  SELECT COUNT(*) FILTER (WHERE target IN (0, 1)) AS NN, COUNT(*) FILTER (WHERE target = 1) AS BB FROM loan_apps
)
SELECT CAST((SELECT COUNT(*) FROM tags) AS BIGINT) AS n_tag_features, CAST((SELECT coalesce(SUM(up), 0) FROM tags) AS BIGINT) AS n_lift_above_1,
       BB / NN AS base_rate FROM totals
