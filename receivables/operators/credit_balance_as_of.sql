-- uses: credit_ranked_all
SELECT acctno, doc_no, line, user_doc, doc_date, tag AS row_tag,
  CAST(round(pick.b, 2) AS DECIMAL(19,2)) AS open_balance, CAST(round(pick.c, 2) AS DECIMAL(19,2)) AS c_open_balance
FROM (
  SELECT *, coalesce(next_change[1], last_change[1], undated[1]) AS pick,
    CASE WHEN len(next_change) > 0 THEN 'after' WHEN len(last_change) > 0 THEN 'on_or_before' END AS tag
  FROM (
    SELECT acctno, doc_no, line, user_doc, doc_date,
      list({'b': balance_before, 'c': c_balance_before} ORDER BY change_date, change_amount DESC NULLS LAST) FILTER (WHERE row_tag = 'after') AS next_change,
      list({'b': balance, 'c': c_balance} ORDER BY change_date DESC, change_amount DESC NULLS LAST) FILTER (WHERE row_tag = 'on_or_before') AS last_change,
      list({'b': balance_before, 'c': c_balance_before} ORDER BY change_amount DESC NULLS LAST) FILTER (WHERE row_tag IS NULL AND balance_before <> 0) AS undated
    FROM credit_ranked_all GROUP BY ALL
  ) changes
) picks
WHERE pick IS NOT NULL AND (tag IS NULL OR pick.b < 0)
