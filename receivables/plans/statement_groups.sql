-- uses: overdue_days_all
SELECT customer_name, company_no,
       list({'invoice_no': invoice_no, 'customer_po': customer_po, 'document_date': document_date,
             'due_date': due_date, 'converted_invoice_total': converted_invoice_total, 'coa': coa,
             'currency': currency, 'days_overdue': days_overdue} ORDER BY due_date NULLS FIRST, invoice_no NULLS FIRST, customer_po NULLS FIRST, document_date NULLS FIRST, converted_invoice_total NULLS FIRST, coa NULLS FIRST, currency NULLS FIRST, days_overdue NULLS FIRST) AS invoices
FROM overdue_days_all GROUP BY customer_name, company_no
