-- uses: ledger_positions
SELECT doc_no, line, user_doc, companyno, doc_category, doc_status, arap_curency_state,
       open_balance, c_open_balance
FROM ledger_positions
