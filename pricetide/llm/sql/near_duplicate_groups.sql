WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id,
           CASE WHEN len(words) < 2 THEN words
                ELSE list_distinct([pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)])
           END AS shingles
    FROM split
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.target FROM reached JOIN links ON links.source = reached.target
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
