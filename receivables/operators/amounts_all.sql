-- uses: open_positions, cheque_totals
SELECT o.*, trim(o.user_doc) AS invoice_no,
       CAST(round(o.doc_total - coalesce(t.total_paid, 0), 2) AS DECIMAL(19,2)) AS oa,
       CAST(round(o.c_doc_total - coalesce(t.c_total_paid, 0), 2) AS DECIMAL(19,2)) AS coa
FROM open_positions o LEFT JOIN cheque_totals t ON trim(o.user_doc) = t.invoice_no
