-- Role of every loan_apps column: the id app_id, the label target, or a feature, with its position.
SELECT column_name, CASE column_name WHEN 'app_id' THEN 'id' WHEN 'target' THEN 'label' ELSE 'feature' END AS role,
       CAST(ordinal_position AS INTEGER) AS position
FROM information_schema.columns WHERE table_name = 'loan_apps'
