SELECT rtrim(doc_no) AS doc_no, max(trim(cust_po)) AS cust_po, count(*) AS po_count
FROM invoice_orders GROUP BY 1
