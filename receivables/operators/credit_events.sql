-- uses: credit_refund_events, credit_application_events
SELECT *, 'refund' AS kind FROM credit_refund_events
UNION ALL
SELECT *, 'cheque' AS kind FROM credit_application_events
