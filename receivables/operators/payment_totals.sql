SELECT rtrim(pay_doc_no) AS pay_doc_no,
       upper(rtrim(pay_doc_category)) AS pay_doc_category,
       doc_status,
       CAST(sum(CASE WHEN doc_status <> 11 THEN coalesce(amount, 0) ELSE 0 END) AS DECIMAL(19,4)) AS total_amount,
       CAST(sum(CASE WHEN doc_status = 11 THEN coalesce(orig_netamount, 0) ELSE 0 END) AS DECIMAL(19,4)) AS total_void_amount,
       CAST(sum(CASE WHEN doc_status <> 11 THEN coalesce(c_amount, 0) ELSE 0 END) AS DECIMAL(19,4)) AS c_total_amount,
       CAST(sum(CASE WHEN doc_status = 11 THEN coalesce(c_orig_netamount, 0) ELSE 0 END) AS DECIMAL(19,4)) AS c_total_void_amount
FROM ar_payments
WHERE period_date IS NOT NULL AND period_date <= TIMESTAMP '{as_of}'
GROUP BY 1, 2, 3
