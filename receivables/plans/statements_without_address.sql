-- uses: statements_base
SELECT customer_name, company_no, acctno, invoice_count, total_amount, len(cc_emails) > 0 AS has_cc
FROM statements_base WHERE len(to_emails) = 0
