-- uses: reminder_run_prod
SELECT '2024-06-30 (trial 1)' AS run_label, * EXCLUDE (run_label) FROM reminder_run_prod WHERE trial
