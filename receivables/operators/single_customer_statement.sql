-- uses: overdue_invoices
SELECT * FROM overdue_invoices
WHERE customer_name = 'MERIDANE AERO COMPONENTS & SERVICES' AND company_no = 1
