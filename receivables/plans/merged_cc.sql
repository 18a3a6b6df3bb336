-- uses: routed_base
SELECT customer_name, company_no, merged AS cc FROM routed_base
