-- uses: credit_changes, credit_balance_as_of
SELECT k.acctno, k.doc_no, k.line, k.user_doc, k.doc_date, k.closed_form, b.open_balance AS history,
  coalesce(k.closed_form = b.open_balance
           OR (b.open_balance IS NULL AND (k.closed_form IS NULL OR k.closed_form >= 0)), false) AS agree,
  k.total_sets
FROM (
  SELECT acctno, doc_no, line, user_doc, doc_date,
    CAST(round(CASE WHEN count(*) FILTER (WHERE doc_total IS NULL OR void_total IS NULL) > 0 THEN NULL
                    ELSE min(doc_total - void_total) END
               + coalesce(sum(CASE WHEN change_date <= TIMESTAMP '{as_of}' THEN change_amount END), 0), 2)
         AS DECIMAL(19,2)) AS closed_form,
    count(DISTINCT (doc_total, c_doc_total, void_total, c_void_total)) AS total_sets
  FROM credit_changes
  GROUP BY acctno, doc_no, line, user_doc, doc_date
) k
LEFT JOIN credit_balance_as_of b ON k.acctno = b.acctno AND k.doc_no = b.doc_no AND k.line = b.line
  AND k.user_doc = b.user_doc AND k.doc_date = b.doc_date
