-- uses: payment_totals
SELECT p.* FROM payment_totals p
WHERE EXISTS (SELECT 1 FROM ar_invoices i WHERE trim(i.doc_no) = trim(p.pay_doc_no)
                AND upper(rtrim(i.doc_category)) = p.pay_doc_category)
  AND NOT EXISTS (SELECT 1 FROM ar_invoices i WHERE trim(i.doc_no) = trim(p.pay_doc_no)
                AND upper(rtrim(i.doc_category)) = p.pay_doc_category AND i.doc_status = p.doc_status)
