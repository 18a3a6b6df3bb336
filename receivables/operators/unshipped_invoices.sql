SELECT DISTINCT trim(h.user_doc) AS invoice_no
FROM invoice_headers h JOIN invoice_lines l ON rtrim(l.doc_no) = rtrim(h.doc_no)
WHERE h.companyno IN (1, 2) AND trim(h.hous_airbill) = '' AND trim(h.mast_airbill) = ''
  AND l.unitp <> 0 AND l.unitp IS NOT NULL
