-- uses: overdue_invoices
SELECT customer_name, CAST(coalesce(sum(coa), 0) AS DECIMAL(19,2)) AS total_overdue,
       count(invoice_no) AS invoice_count, min(due_date) AS oldest_due_date
FROM overdue_invoices WHERE customer_name IS NOT NULL GROUP BY customer_name
