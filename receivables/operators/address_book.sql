-- uses: contact_roles
SELECT acctno, role, list(item ORDER BY contact_id, pos) AS emails
FROM (
  SELECT *, row_number() OVER (PARTITION BY acctno, role, lower(item) ORDER BY contact_id, pos) AS rn
  FROM (
    SELECT acctno, role, contact_id, pos, regexp_replace(raw_item, '^\s+|\s+$', '', 'g') AS item
    FROM (
      SELECT acctno, role, contact_id, unnest(string_split_regex(email, '[;,]')) AS raw_item,
             generate_subscripts(string_split_regex(email, '[;,]'), 1) AS pos
      FROM contact_roles WHERE acctno IS NOT NULL AND acctno <> ''
    ) x
  ) y WHERE item <> ''
) z
WHERE rn = 1
GROUP BY acctno, role
