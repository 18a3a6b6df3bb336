-- uses: positions_open_in_cents, aging_cheque_totals
SELECT o.*, trim(o.user_doc) AS invoice_no,
       CAST(round(o.doc_total - coalesce(t.total_paid, 0), 2) AS DECIMAL(19,2)) AS oa
FROM positions_open_in_cents o LEFT JOIN aging_cheque_totals t ON trim(o.user_doc) = t.invoice_no
