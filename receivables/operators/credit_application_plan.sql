-- uses: credit_balance_as_of, overdue_invoices
SELECT c.acctno, c.doc_no, c.line, c.user_doc, c.doc_date, d.company_no, d.invoice_no, d.due_date,
       CAST(least(c.upto, d.upto) - greatest(c.upto + c.open_balance, d.upto - d.amount) AS DECIMAL(19,2)) AS applied
FROM (
    SELECT *, sum(-open_balance) OVER (PARTITION BY acctno ORDER BY doc_date, doc_no, line, user_doc) AS upto
    FROM credit_balance_as_of WHERE open_balance < 0
) c JOIN (
    SELECT *, sum(amount) OVER (PARTITION BY acctno ORDER BY due_date, invoice_no, company_no) AS upto
    FROM (SELECT trim(acctno) AS acctno, company_no, invoice_no, min(due_date) AS due_date, sum(oa) AS amount
          FROM overdue_invoices WHERE oa > 0 GROUP BY ALL)
) d ON c.acctno = d.acctno AND c.upto > d.upto - d.amount AND d.upto > c.upto + c.open_balance
