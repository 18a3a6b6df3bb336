-- uses: overdue_days_all
SELECT customer_name, company_no,
       left(replace(trim(regexp_replace(CASE WHEN company_no IS NULL THEN coalesce(customer_name, 'None') ELSE coalesce(customer_name, 'None') || '_Com' || CAST(company_no AS VARCHAR) END, '[^\p{L}\p{N} _-]', '_', 'g')), ' ', '_'), 80) || '_090507.html' AS file_name
FROM (SELECT DISTINCT customer_name, company_no FROM overdue_days_all) g
