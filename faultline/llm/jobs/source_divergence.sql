WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), vocabulary AS (
    SELECT lang, term, count(*)::HUGEINT AS n FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, coalesce(own.n, 0)::HUGEINT AS n
    FROM sources
    JOIN vocabulary USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM occurrences GROUP BY ALL) own USING (lang, source, term)
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p FROM counts
), lang_shares AS (
    SELECT lang, term, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q FROM vocabulary
), sums AS (
    SELECT lang, own.source, other.source AS item, sum((own.p - other.p) * (own.p - other.p) // other.p) AS value
    FROM shares own JOIN shares other USING (lang, term)
    GROUP BY ALL
), pairs AS (
    SELECT lang, own.source, other.source AS item
    FROM sources own JOIN sources other USING (lang)
    WHERE own.source <> other.source
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN sums USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q
    FROM shares JOIN lang_shares USING (lang, term)
    WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY items.value DESC, item))::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
