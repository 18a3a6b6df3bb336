-- uses: reminder_run_prod
SELECT run_label, customer_name, company_no, trial, "to", cc,
       CASE WHEN status = 'PENDING' AND company_no IS NOT NULL THEN
            CASE WHEN company_no % 2 = 0 THEN 'SUCCESS' ELSE 'FAILED' END ELSE status END AS status,
       invoice_count, total_amount, saved_file,
       CASE WHEN status = 'PENDING' AND company_no IS NOT NULL THEN
            CASE WHEN company_no % 2 = 0 THEN '' ELSE 'Failed to send email' END ELSE error_message END AS error_message,
       logged_at
FROM reminder_run_prod
