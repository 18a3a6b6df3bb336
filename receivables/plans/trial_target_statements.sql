-- uses: statements_base
SELECT customer_name, company_no, invoice_count, total_amount FROM statements_base WHERE trial
