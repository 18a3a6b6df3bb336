-- uses: routed_base
SELECT 'dry-run' AS mode, customer_name, company_no, skipped, CASE WHEN skipped THEN []::VARCHAR[] ELSE to_emails END AS "to",
       CASE WHEN skipped THEN cc_emails ELSE merged END AS cc FROM routed_base
UNION ALL
SELECT 'prod', customer_name, company_no, skipped, CASE WHEN skipped THEN []::VARCHAR[] ELSE to_emails END,
       CASE WHEN skipped THEN cc_emails ELSE merged END FROM routed_base
UNION ALL
SELECT 'trial', customer_name, company_no, skipped, CASE WHEN skipped THEN []::VARCHAR[] ELSE to_emails END,
       CASE WHEN skipped THEN cc_emails ELSE merged END FROM routed_base WHERE trial
UNION ALL
SELECT 'test', customer_name, company_no, skipped, CASE WHEN skipped THEN []::VARCHAR[] ELSE ['test@example.org'] END,
       CASE WHEN skipped THEN cc_emails ELSE []::VARCHAR[] END FROM routed_base
UNION ALL
SELECT 'trial-safe', customer_name, company_no, skipped, CASE WHEN skipped THEN []::VARCHAR[] ELSE ['safe@example.org'] END,
       CASE WHEN skipped THEN cc_emails ELSE ['audit@example.org', 'DESK2@example.org', 'safecc@example.org'] END
FROM routed_base WHERE trial
