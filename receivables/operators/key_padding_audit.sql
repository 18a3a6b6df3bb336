SELECT 'ar_invoices' AS table_name, 'acctno' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE acctno IS NULL) AS nulls, count(*) FILTER (WHERE acctno LIKE ' %') AS "leading", count(*) FILTER (WHERE acctno LIKE '% ') AS "trailing", count(*) FILTER (WHERE acctno LIKE ' %' AND acctno LIKE '% ') AS "both", count(DISTINCT trim(acctno)) AS distinct_trimmed FROM ar_invoices
UNION ALL
SELECT 'ar_invoices' AS table_name, 'subc' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE subc IS NULL) AS nulls, count(*) FILTER (WHERE subc LIKE ' %') AS "leading", count(*) FILTER (WHERE subc LIKE '% ') AS "trailing", count(*) FILTER (WHERE subc LIKE ' %' AND subc LIKE '% ') AS "both", count(DISTINCT trim(subc)) AS distinct_trimmed FROM ar_invoices
UNION ALL
SELECT 'ar_invoices' AS table_name, 'user_doc' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE user_doc IS NULL) AS nulls, count(*) FILTER (WHERE user_doc LIKE ' %') AS "leading", count(*) FILTER (WHERE user_doc LIKE '% ') AS "trailing", count(*) FILTER (WHERE user_doc LIKE ' %' AND user_doc LIKE '% ') AS "both", count(DISTINCT trim(user_doc)) AS distinct_trimmed FROM ar_invoices
UNION ALL
SELECT 'ar_invoices' AS table_name, 'name' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE name IS NULL) AS nulls, count(*) FILTER (WHERE name LIKE ' %') AS "leading", count(*) FILTER (WHERE name LIKE '% ') AS "trailing", count(*) FILTER (WHERE name LIKE ' %' AND name LIKE '% ') AS "both", count(DISTINCT trim(name)) AS distinct_trimmed FROM ar_invoices
UNION ALL
SELECT 'ar_payments' AS table_name, 'pay_doc_no' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE pay_doc_no IS NULL) AS nulls, count(*) FILTER (WHERE pay_doc_no LIKE ' %') AS "leading", count(*) FILTER (WHERE pay_doc_no LIKE '% ') AS "trailing", count(*) FILTER (WHERE pay_doc_no LIKE ' %' AND pay_doc_no LIKE '% ') AS "both", count(DISTINCT trim(pay_doc_no)) AS distinct_trimmed FROM ar_payments
UNION ALL
SELECT 'invoice_headers' AS table_name, 'user_doc' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE user_doc IS NULL) AS nulls, count(*) FILTER (WHERE user_doc LIKE ' %') AS "leading", count(*) FILTER (WHERE user_doc LIKE '% ') AS "trailing", count(*) FILTER (WHERE user_doc LIKE ' %' AND user_doc LIKE '% ') AS "both", count(DISTINCT trim(user_doc)) AS distinct_trimmed FROM invoice_headers
UNION ALL
SELECT 'invoice_orders' AS table_name, 'cust_po' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE cust_po IS NULL) AS nulls, count(*) FILTER (WHERE cust_po LIKE ' %') AS "leading", count(*) FILTER (WHERE cust_po LIKE '% ') AS "trailing", count(*) FILTER (WHERE cust_po LIKE ' %' AND cust_po LIKE '% ') AS "both", count(DISTINCT trim(cust_po)) AS distinct_trimmed FROM invoice_orders
UNION ALL
SELECT 'credit_docs' AS table_name, 'acctno' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE acctno IS NULL) AS nulls, count(*) FILTER (WHERE acctno LIKE ' %') AS "leading", count(*) FILTER (WHERE acctno LIKE '% ') AS "trailing", count(*) FILTER (WHERE acctno LIKE ' %' AND acctno LIKE '% ') AS "both", count(DISTINCT trim(acctno)) AS distinct_trimmed FROM credit_docs
UNION ALL
SELECT 'ar_ap_entries' AS table_name, 'doc_no' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE doc_no IS NULL) AS nulls, count(*) FILTER (WHERE doc_no LIKE ' %') AS "leading", count(*) FILTER (WHERE doc_no LIKE '% ') AS "trailing", count(*) FILTER (WHERE doc_no LIKE ' %' AND doc_no LIKE '% ') AS "both", count(DISTINCT trim(doc_no)) AS distinct_trimmed FROM ar_ap_entries
UNION ALL
SELECT 'ar_ap_entries' AS table_name, 'line' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE line IS NULL) AS nulls, count(*) FILTER (WHERE line LIKE ' %') AS "leading", count(*) FILTER (WHERE line LIKE '% ') AS "trailing", count(*) FILTER (WHERE line LIKE ' %' AND line LIKE '% ') AS "both", count(DISTINCT trim(line)) AS distinct_trimmed FROM ar_ap_entries
UNION ALL
SELECT 'cheque_headers' AS table_name, 'acctno' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE acctno IS NULL) AS nulls, count(*) FILTER (WHERE acctno LIKE ' %') AS "leading", count(*) FILTER (WHERE acctno LIKE '% ') AS "trailing", count(*) FILTER (WHERE acctno LIKE ' %' AND acctno LIKE '% ') AS "both", count(DISTINCT trim(acctno)) AS distinct_trimmed FROM cheque_headers
UNION ALL
SELECT 'customer_search' AS table_name, 'acctno' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE acctno IS NULL) AS nulls, count(*) FILTER (WHERE acctno LIKE ' %') AS "leading", count(*) FILTER (WHERE acctno LIKE '% ') AS "trailing", count(*) FILTER (WHERE acctno LIKE ' %' AND acctno LIKE '% ') AS "both", count(DISTINCT trim(acctno)) AS distinct_trimmed FROM customer_search
UNION ALL
SELECT 'contacts' AS table_name, 'acctno' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE acctno IS NULL) AS nulls, count(*) FILTER (WHERE acctno LIKE ' %') AS "leading", count(*) FILTER (WHERE acctno LIKE '% ') AS "trailing", count(*) FILTER (WHERE acctno LIKE ' %' AND acctno LIKE '% ') AS "both", count(DISTINCT trim(acctno)) AS distinct_trimmed FROM contacts
