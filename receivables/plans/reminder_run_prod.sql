-- uses: routed_base
SELECT '2024-06-30 (prod 1)' AS run_label, customer_name, company_no, trial,
       CASE WHEN skipped THEN '' ELSE array_to_string(to_emails, ', ') END AS "to",
       array_to_string(CASE WHEN skipped THEN cc_emails ELSE merged END, ', ') AS cc,
       CASE WHEN skipped THEN 'SKIPPED_NO_EMAIL' ELSE 'PENDING' END AS status,
       invoice_count, total_amount, '' AS saved_file, CASE WHEN skipped THEN 'No To: email for ACCTNO=' || CASE WHEN acctno IS NULL THEN 'None' ELSE '''' || acctno || '''' END ELSE '' END AS error_message, TIMESTAMP '2024-06-30 09:05:07' AS logged_at
FROM routed_base
