SELECT contact_id, regexp_replace(acctno, '^\s+|\s+$', '', 'g') AS acctno, 'to' AS role, email FROM contacts
WHERE upper(rtrim(division)) = 'AVA' AND upper(rtrim(depart)) = '320' AND email IS NOT NULL AND trim(email) <> '' AND regexp_matches(ccode, 'SA1[0-9]', 'i')
UNION ALL
SELECT contact_id, regexp_replace(acctno, '^\s+|\s+$', '', 'g'), 'cc', email FROM contacts
WHERE upper(rtrim(division)) = 'AVA' AND upper(rtrim(depart)) = '320' AND email IS NOT NULL AND trim(email) <> '' AND regexp_matches(ccode, 'SA[2-9][0-9]|SA01', 'i')
UNION ALL
SELECT contact_id, regexp_replace(acctno, '^\s+|\s+$', '', 'g'), 'from', email FROM contacts
WHERE upper(rtrim(division)) = 'AVA' AND upper(rtrim(depart)) = '320' AND email IS NOT NULL AND trim(email) <> '' AND regexp_matches(ccode, 'SA01', 'i')
