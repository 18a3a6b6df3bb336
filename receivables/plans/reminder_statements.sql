-- uses: statements_base
SELECT customer_name, company_no, acctno, invoice_count, total_amount, currency_count, account_count,
       to_emails, cc_emails, from_emails, trial
FROM statements_base
