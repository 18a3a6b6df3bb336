WITH paid AS (
    SELECT trim(pay_doc_no) AS number, upper(rtrim(pay_doc_category)) AS category, doc_status AS status,
           sum(CASE doc_status WHEN 11 THEN orig_netamount ELSE amount END) AS base,
           sum(CASE doc_status WHEN 11 THEN c_orig_netamount ELSE c_amount END) AS converted
    FROM ar_payments WHERE period_date <= TIMESTAMP '{as_of}'
    GROUP BY rtrim(pay_doc_no), number, category, status
), lines AS (
    SELECT l.* REPLACE (rtrim(l.doc_no) AS doc_no, rtrim(l.line) AS line, rtrim(l.user_doc) AS user_doc), l.user_doc AS raw_user_doc,
           CAST(coalesce(l.doc_total, 0) - coalesce(paid.base, 0) AS DECIMAL(19,4)) AS open_balance,
           CAST(coalesce(l.c_doc_total, 0) - coalesce(paid.converted, 0) AS DECIMAL(19,4)) AS c_open_balance
    FROM ar_invoices l LEFT JOIN paid
      ON trim(l.doc_no) = paid.number AND upper(rtrim(l.doc_category)) = paid.category AND l.doc_status = paid.status
)
SELECT *, CASE arap_curency_state WHEN 0 THEN open_balance WHEN 1 THEN c_open_balance END AS deciding_balance,
       inv_date <= TIMESTAMP '{as_of}' AND CASE doc_status WHEN 11 THEN updated_dte > TIMESTAMP '{as_of}' ELSE doc_status IS NOT NULL END AS in_force
FROM lines
