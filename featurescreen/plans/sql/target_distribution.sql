-- Count and share of each label value of loan_apps, NULL included; share rounded half away from zero.
WITH c AS (SELECT target, COUNT(*) AS n FROM loan_apps GROUP BY target),
t AS (SELECT SUM(n) AS total FROM c)
SELECT CAST(target AS INTEGER) AS target, CAST(n AS BIGINT) AS n,
       CAST((2000 * n + total) // (2 * total) AS DOUBLE) / 1000 AS share
FROM c, t
