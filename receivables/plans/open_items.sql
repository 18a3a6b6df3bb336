-- uses: open_positions, customer_po
SELECT o.name AS customer_name, trim(o.user_doc) AS invoice_no,
       CAST(round(o.open_balance, 2) AS DECIMAL(19,2)) AS balance, o.inv_due AS due_date,
       o.doc_date AS document_date, po.cust_po AS po_number
FROM open_positions o
LEFT JOIN invoice_headers h ON o.user_doc = rtrim(h.user_doc)
LEFT JOIN customer_po po ON po.doc_no = rtrim(h.doc_no)
WHERE round(o.open_balance, 2) > 0
