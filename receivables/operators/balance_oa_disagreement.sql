-- uses: amounts_all
SELECT doc_no, line, invoice_no, CAST(round(open_balance, 2) AS DECIMAL(19,2)) AS open_balance, oa,
       CAST(round(open_balance, 2) - oa AS DECIMAL(19,2)) AS difference
FROM amounts_all WHERE round(open_balance, 2) IS DISTINCT FROM oa
