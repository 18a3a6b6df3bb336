-- uses: overdue_invoices
SELECT CAST(row_number() OVER (ORDER BY customer_name NULLS FIRST, due_date NULLS FIRST, invoice_no NULLS FIRST, company_no NULLS FIRST, invoice_no NULLS FIRST, acctno NULLS FIRST, customer_name NULLS FIRST, currency NULLS FIRST, document_date NULLS FIRST, due_date NULLS FIRST, invoice_total NULLS FIRST, converted_invoice_total NULLS FIRST, open_balance NULLS FIRST, converted_open_balance NULLS FIRST, oa NULLS FIRST, coa NULLS FIRST, apply_to_period NULLS FIRST, customer_po NULLS FIRST) AS INTEGER) AS line_no,
       company_no, invoice_no, acctno, customer_name, currency, document_date, due_date, invoice_total, converted_invoice_total, open_balance, converted_open_balance, oa, coa, apply_to_period, customer_po
FROM overdue_invoices
