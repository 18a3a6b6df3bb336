-- uses: overdue_days_all
SELECT company_no, customer_name, invoice_no, due_date, days_overdue FROM overdue_days_all
