-- uses: open_positions
SELECT trim(user_doc) AS invoice_no, count(*) AS open_rows, count(DISTINCT doc_no) AS documents,
       count(DISTINCT companyno) AS companies
FROM open_positions GROUP BY 1 HAVING count(*) > 1
