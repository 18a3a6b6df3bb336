SELECT 'ar_invoices' AS table_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE companyno IS NULL) AS null_first FROM ar_invoices
UNION ALL
SELECT 'ar_payments' AS table_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE pay_doc_no IS NULL) AS null_first FROM ar_payments
UNION ALL
SELECT 'cheque_lines' AS table_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE pay_doc_no IS NULL) AS null_first FROM cheque_lines
UNION ALL
SELECT 'invoice_headers' AS table_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE doc_no IS NULL) AS null_first FROM invoice_headers
UNION ALL
SELECT 'invoice_lines' AS table_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE doc_no IS NULL) AS null_first FROM invoice_lines
UNION ALL
SELECT 'invoice_orders' AS table_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE doc_no IS NULL) AS null_first FROM invoice_orders
UNION ALL
SELECT 'credit_docs' AS table_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE acctno IS NULL) AS null_first FROM credit_docs
UNION ALL
SELECT 'ar_ap_entries' AS table_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE acctno IS NULL) AS null_first FROM ar_ap_entries
UNION ALL
SELECT 'cheque_headers' AS table_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE check_no IS NULL) AS null_first FROM cheque_headers
UNION ALL
SELECT 'order_documents' AS table_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE doc_no IS NULL) AS null_first FROM order_documents
UNION ALL
SELECT 'customer_search' AS table_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE acctno IS NULL) AS null_first FROM customer_search
UNION ALL
SELECT 'contacts' AS table_name, count(*) AS rows_read, count(*) AS rows_written, count(*) FILTER (WHERE contact_id IS NULL) AS null_first FROM contacts
