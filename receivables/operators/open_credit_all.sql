-- uses: credit_balance_as_of
SELECT i.*, b.open_balance
FROM credit_balance_as_of b
JOIN ar_invoices i ON trim(i.user_doc) = b.user_doc AND rtrim(i.line) = b.line
WHERE i.doc_total < 0
