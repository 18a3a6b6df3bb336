-- uses: positions_open_in_cents
SELECT trim(o.user_doc) AS invoice_no,
       CAST(sum(c.amount) AS DECIMAL(19,4)) AS total_paid,
       CAST(sum(c.c_amount) AS DECIMAL(19,4)) AS c_total_paid
FROM positions_open_in_cents o
JOIN invoice_headers h ON rtrim(o.user_doc) = rtrim(h.user_doc)
JOIN cheque_lines c ON rtrim(c.pay_doc_no) = rtrim(h.doc_no)
 AND upper(rtrim(c.pay_doc_category)) = 'IV' AND upper(rtrim(c.doc_type)) = 'AR'
 AND c.pay_apply <= TIMESTAMP '{as_of}'
GROUP BY 1
