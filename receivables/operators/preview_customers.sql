-- uses: overdue_customers
SELECT CAST(row_number() OVER (ORDER BY customer_name NULLS FIRST) AS INTEGER) AS position, customer_name
FROM overdue_customers ORDER BY customer_name NULLS FIRST LIMIT 15
