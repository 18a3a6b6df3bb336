-- uses: positions_open_in_cents, open_credit_all
SELECT 'invoice' AS kind, companyno, subc, acctno, doc_no, line, raw_user_doc AS user_doc, trim(user_doc) AS invoice_no,
       doc_category, doc_status, name, doc_date, inv_due, post_gl_date, doc_total, open_balance,
       parent_doccategory, parent_doc_no, sman1_code
FROM positions_open_in_cents
UNION ALL
SELECT 'credit', companyno, subc, acctno, rtrim(doc_no), rtrim(line), user_doc, trim(user_doc),
       doc_category, doc_status, name, doc_date, inv_due, post_gl_date, doc_total, open_balance,
       parent_doccategory, parent_doc_no, sman1_code
FROM open_credit_all
