-- uses: routed_base
SELECT '2024-06-30 (prod 1)' AS run_label, customer_name, company_no, to_emails, merged AS cc_emails
FROM routed_base WHERE NOT skipped
