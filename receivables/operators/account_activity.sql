-- uses: credit_events
SELECT * FROM (
WITH documents AS (
  SELECT DISTINCT ON (doc_no, line) trim(acctno) AS acctno, trim(doc_no) AS number, upper(rtrim(doc_category)) AS category, doc_status, doc_date, doc_total
  FROM ar_invoices WHERE doc_status <> 11
), movements AS (
  SELECT acctno, doc_date AS moment, 'document' AS kind, number, doc_total AS amount FROM documents
  UNION ALL
  SELECT d.acctno, p.period_date, 'payment', d.number, -p.amount
  FROM ar_payments p JOIN (SELECT DISTINCT acctno, number, category, doc_status FROM documents) d
    ON trim(p.pay_doc_no) = d.number AND upper(rtrim(p.pay_doc_category)) = d.category AND p.doc_status = d.doc_status
  UNION ALL
  SELECT e.acctno, e.change_date, 'credit use', e.doc_no, e.change_amount
  FROM credit_events e WHERE (e.acctno, e.doc_no) IN (SELECT (acctno, number) FROM documents)
), counted AS (
  SELECT *, CAST(moment AS DATE) AS day, date_trunc('month', TIMESTAMP '{as_of}') AS start
  FROM movements WHERE moment <= TIMESTAMP '{as_of}' AND amount <> 0
), entries AS (
  SELECT acctno, CAST(start AS DATE) AS day, 'opening' AS kind, '' AS doc_no, coalesce(sum(amount) FILTER (WHERE moment < start), 0) AS amount
  FROM counted GROUP BY acctno, start
  UNION ALL
  SELECT acctno, day, kind, number, sum(amount) FROM counted WHERE moment >= start GROUP BY acctno, day, kind, number
)
SELECT acctno, day, kind, doc_no, CAST(amount AS DECIMAL(19,4)) AS amount,
       CAST(sum(amount) OVER (PARTITION BY acctno ORDER BY kind <> 'opening', day, kind, doc_no) AS DECIMAL(19,4)) AS balance
FROM entries
) activity
