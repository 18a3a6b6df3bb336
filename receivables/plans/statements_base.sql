-- uses: overdue_days_all, address_book
SELECT g.*, coalesce(t.emails, []::VARCHAR[]) AS to_emails, coalesce(c.emails, []::VARCHAR[]) AS cc_emails,
       coalesce(f.emails, []::VARCHAR[]) AS from_emails, coalesce((customer_name = 'MERIDANE AERO COMPONENTS & SERVICES' AND company_no = 1) OR (customer_name = 'MERIDANE AERO COMPONENTS & SERVICES' AND company_no = 4) OR (customer_name = 'meridane aero components & services' AND company_no = 2) OR (customer_name = 'NOBODY LTD' AND company_no = 1), false) AS trial
FROM (
  SELECT customer_name, company_no,
         arg_min(regexp_replace(acctno, '^\s+|\s+$', '', 'g'), (due_date, invoice_no)) FILTER (WHERE acctno IS NOT NULL) AS acctno,
         count(*) AS invoice_count, CAST(coalesce(sum(coa), 0) AS DECIMAL(19,2)) AS total_amount,
         count(DISTINCT currency) AS currency_count,
         count(DISTINCT regexp_replace(acctno, '^\s+|\s+$', '', 'g')) AS account_count
  FROM overdue_days_all GROUP BY customer_name, company_no
) g
LEFT JOIN address_book t ON t.acctno = g.acctno AND t.role = 'to'
LEFT JOIN address_book c ON c.acctno = g.acctno AND c.role = 'cc'
LEFT JOIN address_book f ON f.acctno = g.acctno AND f.role = 'from'
