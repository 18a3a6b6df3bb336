-- uses: credit_balance_as_of
SELECT trim(acctno) AS acctno, count(*) AS credit_count,
       CAST(round(sum(open_balance), 2) AS DECIMAL(19,2)) AS unapplied,
       CAST(round(sum(c_open_balance), 2) AS DECIMAL(19,2)) AS c_unapplied,
       min(doc_date) AS oldest_credit
FROM credit_balance_as_of WHERE open_balance < 0 GROUP BY 1
