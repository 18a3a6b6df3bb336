-- uses: amounts_all, customer_po
SELECT a.companyno AS company_no, a.invoice_no, rtrim(a.acctno) AS acctno, a.name AS customer_name,
       a.curency_conv AS currency, a.doc_date AS document_date, a.inv_due AS due_date,
       CAST(round(a.doc_total, 2) AS DECIMAL(19,2)) AS invoice_total,
       CAST(round(a.c_doc_total, 2) AS DECIMAL(19,2)) AS converted_invoice_total,
       CAST(round(a.open_balance, 2) AS DECIMAL(19,2)) AS open_balance,
       CAST(round(a.c_open_balance, 2) AS DECIMAL(19,2)) AS converted_open_balance,
       a.oa, a.coa, a.post_gl_date AS apply_to_period, po.cust_po AS customer_po
FROM amounts_all a
LEFT JOIN invoice_headers h ON a.user_doc = rtrim(h.user_doc)
LEFT JOIN customer_po po ON po.doc_no = rtrim(h.doc_no)
WHERE a.coa >= 1
  AND CAST(a.inv_due AS DATE) < CAST(TIMESTAMP '{as_of}' AS DATE)
  AND upper(a.name) NOT LIKE '%INTRA GROUP%' AND upper(a.name) NOT LIKE '%SISTER CO%'
  AND upper(a.name) NOT LIKE '%HOLDCO%'
  AND a.companyno <> 3 AND a.companyno <> 7
  AND a.doc_no NOT IN (SELECT rtrim(doc_no) FROM ar_invoices WHERE doc_status = 11 OR doc_status IS NULL)
