-- uses: credit_changes
SELECT *, CAST(balance - change_amount AS DECIMAL(19,4)) AS balance_before,
       CAST(c_balance - c_change_amount AS DECIMAL(19,4)) AS c_balance_before
FROM (
  SELECT *, CAST(doc_total - void_total + cumulative AS DECIMAL(19,4)) AS balance,
         CAST(c_doc_total - c_void_total + c_cumulative AS DECIMAL(19,4)) AS c_balance
  FROM (
    SELECT *,
      CAST(sum(change_amount) OVER (PARTITION BY acctno, doc_no, line, user_doc, doc_date
           ORDER BY change_date ASC NULLS LAST, change_amount DESC NULLS LAST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(19,4)) AS cumulative,
      CAST(sum(c_change_amount) OVER (PARTITION BY acctno, doc_no, line, user_doc, doc_date
           ORDER BY change_date ASC NULLS LAST, change_amount DESC NULLS LAST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(19,4)) AS c_cumulative
    FROM credit_changes
  ) s
) b
