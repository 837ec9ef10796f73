-- Gaussian kernel density per label class of every loan_apps feature with more than 10 distinct values,
-- from 512 equal-width cells, bandwidth stddev * n^(-1/5), on 128 points across the labelled range.
WITH allnum AS (
  SELECT if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE) FROM loan_apps
), al AS (
  SELECT feature, value FROM allnum UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
), cont AS (
  SELECT feature FROM al GROUP BY feature HAVING COUNT(DISTINCT value) > 10
), lab AS (
  SELECT target, if(isnan(COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE), NULL, COLUMNS(* EXCLUDE (app_id, target, channel, product, city, applied_at, loaded_at, notes))::DOUBLE) FROM loan_apps WHERE target IN (0, 1)
), ll AS (
  SELECT target, feature, value FROM lab UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (target))))
  WHERE feature IN (SELECT feature FROM cont)
), rng AS (
  SELECT feature, MIN(value) AS lo, MAX(value) AS hi FROM ll GROUP BY feature HAVING MAX(value) > MIN(value)
), cls AS (
  SELECT feature, target, COUNT(*) AS n, STDDEV_SAMP(value) * POW(COUNT(*), -0.2) AS h
  FROM ll GROUP BY feature, target HAVING COUNT(*) >= 2 AND STDDEV_SAMP(value) > 0
), cells AS (
  SELECT l.feature, l.target, r.lo, r.hi, least(floor((l.value - r.lo) / (r.hi - r.lo) * 512), 511) AS j, COUNT(*) AS c
  FROM ll l JOIN rng r ON l.feature = r.feature GROUP BY ALL
), grid AS (
  SELECT range AS i FROM range(128)
)
SELECT c.feature, CAST(c.target AS INTEGER) AS target, CAST(g.i AS INTEGER) AS x_index,
       c.lo + g.i * (c.hi - c.lo) / 127 AS x,
       SUM(c.c * exp(-0.5 * pow((c.lo + g.i * (c.hi - c.lo) / 127 - (c.lo + (c.j + 0.5) * (c.hi - c.lo) / 512)) / k.h, 2)))
         / sqrt(2 * pi()) / (ANY_VALUE(k.n) * ANY_VALUE(k.h)) AS density
FROM cells c JOIN cls k ON c.feature = k.feature AND c.target = k.target CROSS JOIN grid g
GROUP BY c.feature, c.target, g.i, c.lo, c.hi
