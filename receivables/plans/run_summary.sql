-- uses: run_log_receipts_merge
SELECT run_label, count(*) AS groups,
       count(*) FILTER (WHERE status IN ('SUCCESS', 'DRY_RUN')) AS successes,
       count(*) FILTER (WHERE status = 'FAILED') AS failures,
       count(*) FILTER (WHERE status = 'SKIPPED_NO_EMAIL') AS skipped,
       count(*) FILTER (WHERE status = 'PENDING') AS pending
FROM run_log_receipts_merge GROUP BY run_label
