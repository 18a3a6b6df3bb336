-- uses: overdue_invoices
SELECT company_no, currency, count(*) AS invoice_count,
       CAST(coalesce(sum(coa), 0) AS DECIMAL(19,2)) AS coa_total,
       CAST(coalesce(sum(oa), 0) AS DECIMAL(19,2)) AS oa_total,
       count(DISTINCT customer_name) AS customers
FROM overdue_invoices GROUP BY company_no, currency
