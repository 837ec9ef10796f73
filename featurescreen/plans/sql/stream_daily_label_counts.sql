-- Rows, labelled rows, positives and bad rate per UTC application day of loan_apps.
SELECT CAST(applied_at AT TIME ZONE 'UTC' AS DATE) AS applied_date, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE target IN (0, 1)) AS BIGINT) AS n_labelled,
       CAST(COUNT(*) FILTER (WHERE target = 1) AS BIGINT) AS n_pos,
       CASE WHEN COUNT(*) FILTER (WHERE target IN (0, 1)) > 0
            THEN COUNT(*) FILTER (WHERE target = 1) / COUNT(*) FILTER (WHERE target IN (0, 1)) END AS bad_rate
FROM loan_apps GROUP BY 1
