-- uses: statements_base
SELECT *, len(to_emails) = 0 AS skipped, list_concat(['audit@example.org', 'DESK2@example.org'], list_filter(cc_emails, lambda x: NOT list_contains(['audit@example.org', 'desk2@example.org'], lower(x)))) AS merged
FROM statements_base
