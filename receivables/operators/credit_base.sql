SELECT trim(acctno) AS acctno, trim(doc_no) AS doc_no, trim(line) AS line, trim(user_doc) AS user_doc,
       doc_date, doc_total, c_doc_total, void_total, c_void_total, updated_dte
FROM credit_docs WHERE doc_total < 0 AND doc_date <= TIMESTAMP '{as_of}'
