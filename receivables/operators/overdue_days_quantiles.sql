-- uses: overdue_days
SELECT company_no, count(*) AS "rows",
       CAST(min(CASE WHEN rk >= ceil(0.5 * n) THEN days_overdue END) AS INTEGER) AS p50_days,
       CAST(min(CASE WHEN rk >= ceil(0.9 * n) THEN days_overdue END) AS INTEGER) AS p90_days
FROM (
  SELECT company_no, days_overdue,
         row_number() OVER (PARTITION BY company_no ORDER BY days_overdue) AS rk,
         count(*) OVER (PARTITION BY company_no) AS n
  FROM overdue_days
) r
GROUP BY company_no
