SELECT rtrim(i.doc_no) AS doc_no, rtrim(i.line) AS line, so.user_doc AS so_no
FROM ar_invoices i
LEFT JOIN order_documents tk ON upper(rtrim(i.parent_doccategory)) = 'TK' AND upper(rtrim(tk.doc_kind)) = 'TK'
 AND rtrim(tk.doc_no) = rtrim(i.parent_doc_no)
LEFT JOIN order_documents so ON upper(rtrim(tk.parent_doccategory)) = 'SO' AND upper(rtrim(so.doc_kind)) = 'SO'
 AND rtrim(so.doc_no) = rtrim(tk.parent_doc_no)
