-- uses: statements_base
SELECT CAST(row_number() OVER (ORDER BY invoice_count DESC, total_amount DESC, customer_name ASC NULLS LAST, company_no ASC NULLS LAST) AS INTEGER) AS rank,
       customer_name, company_no, invoice_count, total_amount
FROM statements_base
ORDER BY invoice_count DESC, total_amount DESC, customer_name ASC NULLS LAST, company_no ASC NULLS LAST
LIMIT 10
