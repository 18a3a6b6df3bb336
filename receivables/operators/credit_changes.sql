-- uses: credit_events
SELECT acctno, doc_no, line, user_doc, doc_date, doc_total, c_doc_total, void_total, c_void_total, change_date,
       CAST(sum(change_amount) AS DECIMAL(19,4)) AS change_amount,
       CAST(sum(c_change_amount) AS DECIMAL(19,4)) AS c_change_amount
FROM credit_events
GROUP BY acctno, doc_no, line, user_doc, doc_date, doc_total, c_doc_total, void_total, c_void_total, change_date
