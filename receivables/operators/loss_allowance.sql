WITH lines AS (
  SELECT DISTINCT ON (doc_no, line) * FROM ar_invoices WHERE doc_status <> 11 AND upper(rtrim(doc_category)) IN ('IV', 'DM')
), documents AS (
  SELECT trim(acctno) AS acctno, trim(doc_no) AS number, upper(rtrim(doc_category)) AS category, doc_status,
         sum(doc_total) AS total, min(post_gl_date) AS posted, min(companyno) AS company_no
  FROM lines GROUP BY ALL HAVING sum(doc_total) > 0 AND max(inv_due) IS NOT NULL AND min(post_gl_date) IS NOT NULL
), instants AS (
  SELECT TIMESTAMP '{as_of}' - INTERVAL 1 YEAR AS instant, 'before' AS name UNION ALL SELECT TIMESTAMP '{as_of}', 'now'
), unpaid AS (
  SELECT d.*, i.name, date_diff('day', CAST(d.posted AS DATE), CAST(i.instant AS DATE)) AS age,
         greatest(d.total - coalesce((SELECT sum(p.amount) FROM ar_payments p WHERE trim(p.pay_doc_no) = d.number
           AND upper(rtrim(p.pay_doc_category)) = d.category AND p.doc_status = d.doc_status AND p.period_date <= i.instant), 0), 0) AS unpaid
  FROM documents d JOIN instants i ON d.posted <= i.instant
), paired AS (
  SELECT u.company_no, u.name, u.unpaid, least(u.unpaid, n.unpaid) AS still,
         CASE WHEN u.age <= 30 THEN '0-30' WHEN u.age <= 60 THEN '31-60' WHEN u.age <= 90 THEN '61-90'
              WHEN u.age <= 180 THEN '91-180' WHEN u.age <= 360 THEN '181-360' ELSE 'over 360' END AS band
  FROM unpaid u JOIN unpaid n ON n.name = 'now' AND n.acctno = u.acctno AND n.number = u.number AND n.category = u.category AND n.doc_status = u.doc_status
  WHERE u.unpaid > 0
), sums AS (
  SELECT company_no, band, coalesce(sum(unpaid) FILTER (WHERE name = 'before'), 0) AS unpaid_before,
         coalesce(sum(still) FILTER (WHERE name = 'before'), 0) AS still_unpaid, coalesce(sum(unpaid) FILTER (WHERE name = 'now'), 0) AS unpaid_now
  FROM paired GROUP BY company_no, band
)
SELECT company_no, band, CAST(unpaid_before AS DECIMAL(19,4)), CAST(still_unpaid AS DECIMAL(19,4)),
       CAST(still_unpaid AS DOUBLE) / nullif(CAST(unpaid_before AS DOUBLE), 0) AS loss_rate, CAST(unpaid_now AS DECIMAL(19,4)),
       CAST(still_unpaid AS DOUBLE) / nullif(CAST(unpaid_before AS DOUBLE), 0) * CAST(unpaid_now AS DOUBLE) AS allowance
FROM sums
