-- uses: credit_base
SELECT c.acctno, c.doc_no, c.line, c.user_doc, c.doc_date, c.doc_total, c.c_doc_total, c.void_total,
       c.c_void_total, r.doc_date AS change_date, r.doc_total AS change_amount, r.c_doc_total AS c_change_amount
FROM credit_base c
JOIN ar_ap_entries r ON c.acctno = trim(r.acctno) AND c.doc_no = trim(r.doc_no) AND c.line = trim(r.line)
 AND c.user_doc = trim(r.user_doc) AND upper(rtrim(r.ar_ap)) = 'AP'
