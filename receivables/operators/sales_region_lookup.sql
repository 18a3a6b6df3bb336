SELECT p.acctno, p.subc, c.search10 AS sales_region
FROM (SELECT DISTINCT rtrim(acctno) AS acctno, rtrim(subc) AS subc FROM ar_invoices) p
LEFT JOIN customer_search c ON rtrim(c.acctno) = p.acctno AND rtrim(c.subc) = p.subc
 AND upper(rtrim(c.cust_vend)) IN ('C', 'B')
