-- uses: amounts_all
SELECT doc_no, line, invoice_no, companyno, oa, coa FROM amounts_all
