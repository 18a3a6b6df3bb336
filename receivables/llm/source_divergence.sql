WITH docs AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS lang_n FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 30
), languages AS (
    SELECT lang, count(*) AS terms, sum(lang_n) AS lang_total FROM kept GROUP BY lang
), used AS (
    SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL
), filled AS (
    SELECT g.lang, g.source, k.term, coalesce(u.n, 0)::HUGEINT AS n, k.lang_n, terms, lang_total,
           sum(coalesce(u.n, 0)) OVER (PARTITION BY g.lang, g.source) AS total
    FROM (SELECT DISTINCT lang, source FROM docs) g JOIN kept k USING (lang) JOIN languages USING (lang)
    LEFT JOIN used u ON u.lang = g.lang AND u.source = g.source AND u.term = k.term
), shares AS (
    SELECT lang, source, term, n, 1 + (1000000000 * (n + 5)) // (total + 5 * terms)::HUGEINT AS p,
           1 + (1000000000 * (lang_n + 5)) // (lang_total + 5 * terms)::HUGEINT AS q
    FROM filled
), found AS (
    SELECT lang, source, 'term' AS part, term AS item, p - q AS value FROM shares WHERE n > 0 AND p > q
    UNION ALL
    SELECT a.lang, a.source, 'pair', b.source, coalesce(d.value, 0)
    FROM (SELECT DISTINCT lang, source FROM docs) a JOIN (SELECT DISTINCT lang, source FROM docs) b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (SELECT x.lang, x.source, y.source AS other, sum(abs(x.p - y.p)) AS value
               FROM shares x JOIN shares y USING (lang, term) GROUP BY ALL) d
        ON d.lang = a.lang AND d.source = a.source AND d.other = b.source
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 50
