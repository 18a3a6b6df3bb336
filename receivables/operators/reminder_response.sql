WITH statements AS (
    SELECT run_label, customer_name, company_no, min(logged_at) AS sent_at FROM reminder_log
    WHERE status = 'SUCCESS' AND regexp_full_match(run_label, '\d{4}-\d\d-\d\d \((prod|trial) \d+\)')
    GROUP BY ALL
), receipts AS (
    SELECT s.*, p.amount FROM statements s JOIN ar_payments p
      ON p.doc_status <> 11 AND p.amount > 0 AND p.period_date > s.sent_at AND p.period_date <= s.sent_at + INTERVAL 168 HOURS
    WHERE EXISTS (SELECT 1 FROM ar_invoices i
                  WHERE trim(i.doc_no) = trim(p.pay_doc_no) AND upper(rtrim(i.doc_category)) = upper(rtrim(p.pay_doc_category))
                    AND i.name = s.customer_name AND i.companyno = s.company_no AND i.doc_total > 0 AND i.inv_due < s.sent_at)
)
SELECT s.run_label, count(*) AS statements, count(r.paid) AS statements_paid, CAST(coalesce(sum(r.paid), 0) AS DECIMAL(19,4)) AS amount_paid
FROM statements s LEFT JOIN (SELECT run_label, customer_name, company_no, sum(amount) AS paid FROM receipts GROUP BY ALL) r
  ON r.run_label = s.run_label AND r.customer_name IS NOT DISTINCT FROM s.customer_name AND r.company_no IS NOT DISTINCT FROM s.company_no
GROUP BY s.run_label
