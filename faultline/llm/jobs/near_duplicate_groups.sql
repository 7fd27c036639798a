WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))
    ) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n_shingles + y.n_shingles - shared)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS group_size
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
