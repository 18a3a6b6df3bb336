-- uses: routed_base, statement_file_name
SELECT '2024-06-30 (dry-run 1)' AS run_label, r.customer_name, r.company_no, r.trial,
       CASE WHEN r.skipped THEN '' ELSE array_to_string(r.to_emails, ', ') END AS "to",
       array_to_string(CASE WHEN r.skipped THEN r.cc_emails ELSE r.merged END, ', ') AS cc,
       CASE WHEN r.skipped THEN 'SKIPPED_NO_EMAIL' ELSE 'DRY_RUN' END AS status,
       r.invoice_count, r.total_amount, CASE WHEN r.skipped THEN '' ELSE f.file_name END AS saved_file,
       CASE WHEN r.skipped THEN 'No To: email for ACCTNO=' || CASE WHEN r.acctno IS NULL THEN 'None' ELSE '''' || r.acctno || '''' END ELSE '' END AS error_message,
       TIMESTAMP '2024-06-30 09:05:07' AS logged_at
FROM routed_base r
LEFT JOIN statement_file_name f ON f.customer_name IS NOT DISTINCT FROM r.customer_name
  AND f.company_no IS NOT DISTINCT FROM r.company_no
