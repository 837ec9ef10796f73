-- Seeded 70/30 split of loan_apps per label class (NULL its own class) by md5('42:' || app_id), then app_id.
WITH r AS (
  SELECT app_id, target,
         row_number() OVER (PARTITION BY coalesce(CAST(target AS VARCHAR), 'null') ORDER BY md5('42:' || CAST(app_id AS VARCHAR)), app_id) AS rn,
         COUNT(*) OVER (PARTITION BY coalesce(CAST(target AS VARCHAR), 'null')) AS n
  FROM loan_apps
)
SELECT app_id, CAST(target AS INTEGER) AS target, CASE WHEN rn <= floor(n * 0.3 + 0.5) THEN 'test' ELSE 'train' END AS dataset FROM r
