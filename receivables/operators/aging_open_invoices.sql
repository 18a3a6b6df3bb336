-- uses: positions_open_in_cents
SELECT doc_no, line, user_doc, companyno, doc_category, doc_status, arap_curency_state,
       open_balance, c_open_balance, inv_date
FROM positions_open_in_cents
