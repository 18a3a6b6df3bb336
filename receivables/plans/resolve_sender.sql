-- uses: statements_base
SELECT customer_name, company_no, reply_to, coalesce(nullif(from_emails[1], ''), reply_to) AS from_address,
       reply_to AS contact_email
FROM (SELECT *, CASE WHEN company_no BETWEEN 1 AND 6 THEN 'ar' || company_no || '@example.org'
                     ELSE 'ar@example.org' END AS reply_to FROM statements_base) s
