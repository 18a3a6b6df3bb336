-- uses: reminder_run_dry_run
SELECT CAST(4 AS BIGINT) AS configured_targets, count(*) AS matched_groups,
       CAST(coalesce(sum(invoice_count), 0) AS BIGINT) AS matched_invoices,
       count(*) FILTER (WHERE status = 'DRY_RUN') AS would_send,
       count(*) FILTER (WHERE status = 'FAILED') AS would_fail,
       count(*) FILTER (WHERE status = 'SKIPPED_NO_EMAIL') AS skipped
FROM reminder_run_dry_run WHERE trial
