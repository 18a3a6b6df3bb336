-- uses: overdue_invoices
SELECT TIMESTAMP '{as_of}' AS as_of, * FROM overdue_invoices
