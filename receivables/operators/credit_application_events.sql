-- uses: credit_base
SELECT c.acctno, c.doc_no, c.line, c.user_doc, c.doc_date, c.doc_total, c.c_doc_total, c.void_total,
       c.c_void_total, coalesce(h.check_date, c.updated_dte) AS change_date,
       CAST(coalesce(h.applied, 0) AS DECIMAL(19,4)) AS change_amount,
       CAST(coalesce(h.c_applied, 0) AS DECIMAL(19,4)) AS c_change_amount
FROM credit_base c
LEFT JOIN cheque_headers h ON c.acctno = trim(h.acctno) AND c.doc_no = trim(h.crdt_doc_no) AND c.line = trim(h.crdt_line)
