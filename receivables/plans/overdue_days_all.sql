-- uses: overdue_invoices
SELECT *, CAST(CAST(TIMESTAMP '{as_of}' AS DATE) - CAST(due_date AS DATE) AS INTEGER) AS days_overdue
FROM overdue_invoices WHERE CAST(TIMESTAMP '{as_of}' AS DATE) - CAST(due_date AS DATE) > 0
