-- uses: overdue_days_all
SELECT customer_name, company_no,
       CAST(row_number() OVER (PARTITION BY customer_name, company_no ORDER BY due_date NULLS FIRST, invoice_no NULLS FIRST, customer_po NULLS FIRST, document_date NULLS FIRST, converted_invoice_total NULLS FIRST, coa NULLS FIRST, currency NULLS FIRST, days_overdue NULLS FIRST) AS INTEGER) AS position,
       replace(replace(replace(replace(replace(coalesce(CAST(customer_po AS VARCHAR), ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS po, replace(replace(replace(replace(replace(coalesce(CAST(invoice_no AS VARCHAR), ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS invoice_no,
       coalesce(strftime(document_date, '%m/%d/%Y'), '') AS invoice_date,
       coalesce(format('{:,.2f}', CAST(converted_invoice_total AS DOUBLE)), '') AS invoice_amount, coalesce(format('{:,.2f}', CAST(coa AS DOUBLE)), '') AS open_balance,
       replace(replace(replace(replace(replace(coalesce(CAST(currency AS VARCHAR), ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS currency, coalesce(strftime(due_date, '%m/%d/%Y'), '') AS due_date, days_overdue
FROM overdue_days_all
