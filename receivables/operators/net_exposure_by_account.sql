-- uses: overdue_invoices, credit_balance_as_of
SELECT acctno, CAST(sum(n) AS BIGINT) AS overdue_invoices,
       CAST(coalesce(sum(oa), 0) AS DECIMAL(19,2)) AS overdue_oa,
       CAST(coalesce(sum(cr), 0) AS DECIMAL(19,2)) AS unapplied,
       CAST(coalesce(sum(oa), 0) + coalesce(sum(cr), 0) AS DECIMAL(19,2)) AS net
FROM (
  SELECT trim(acctno) AS acctno, 1 AS n, oa, CAST(NULL AS DECIMAL(19,2)) AS cr FROM overdue_invoices
  UNION ALL
  SELECT trim(acctno), 0, CAST(NULL AS DECIMAL(19,2)), open_balance FROM credit_balance_as_of WHERE open_balance < 0
) u
GROUP BY acctno
