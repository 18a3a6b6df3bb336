-- uses: credit_running_balance
SELECT *,
  CASE WHEN row_tag = 'after' THEN CAST(row_number() OVER (
       PARTITION BY acctno, doc_no, line, user_doc, doc_date, row_tag
       ORDER BY change_date ASC, change_amount DESC NULLS LAST) AS INTEGER) END AS rank_after,
  CASE WHEN row_tag = 'on_or_before' THEN CAST(row_number() OVER (
       PARTITION BY acctno, doc_no, line, user_doc, doc_date, row_tag
       ORDER BY change_date DESC, change_amount DESC NULLS LAST) AS INTEGER) END AS rank_on_or_before
FROM (
  SELECT *, CASE WHEN change_date > TIMESTAMP '{as_of}' THEN 'after'
                 WHEN change_date <= TIMESTAMP '{as_of}' THEN 'on_or_before' END AS row_tag
  FROM credit_running_balance
) t
