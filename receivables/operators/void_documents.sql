SELECT rtrim(doc_no) AS doc_no, count(*) AS void_rows, bool_or(doc_status IS NULL) AS has_null_status
FROM ar_invoices WHERE doc_status = 11 OR doc_status IS NULL GROUP BY 1
