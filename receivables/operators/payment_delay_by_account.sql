WITH lines AS (
  SELECT DISTINCT ON (doc_no, line) * FROM ar_invoices
  WHERE doc_status <> 11 AND upper(rtrim(doc_category)) IN ('IV', 'DM')
), documents AS (
  SELECT trim(acctno) AS acctno, trim(doc_no) AS number, upper(rtrim(doc_category)) AS category, doc_status,
         sum(doc_total) AS total, max(inv_due) AS due
  FROM lines GROUP BY ALL HAVING sum(doc_total) > 0 AND max(inv_due) IS NOT NULL
), receipts AS (
  SELECT trim(pay_doc_no) AS number, upper(rtrim(pay_doc_category)) AS category, doc_status, period_date,
         coalesce(amount, 0) AS amount
  FROM ar_payments WHERE period_date <= TIMESTAMP '{as_of}'
), settled AS (
  SELECT d.*, (
    SELECT min(r.period_date) FROM (
      SELECT number, category, doc_status, period_date,
             sum(amount) OVER (PARTITION BY number, category, doc_status ORDER BY period_date) AS paid
      FROM receipts) r
    WHERE r.number = d.number AND r.category = d.category AND r.doc_status = d.doc_status AND d.total - r.paid < 1) AS settled_at
  FROM documents d
)
SELECT acctno, count(*) AS settled, CAST(sum(total) AS DECIMAL(19,4)) AS settled_total,
       count(*) FILTER (WHERE CAST(settled_at AS DATE) > CAST(due AS DATE)) AS late,
       avg(date_diff('day', CAST(due AS DATE), CAST(settled_at AS DATE))) AS mean_days_late
FROM settled WHERE settled_at IS NOT NULL GROUP BY acctno
