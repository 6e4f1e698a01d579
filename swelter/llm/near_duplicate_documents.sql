WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_zip(words, words[2:])[:greatest(len(words) - 1, 1)]) AS shingle
    FROM texts
),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM (shingles JOIN sizes USING (doc_id)) AS one
    JOIN (shingles JOIN sizes USING (doc_id)) AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other_id
)
SELECT
    doc_id,
    coalesce(size, 0) AS n_shingles,
    min(other_id) AS component_id,
    doc_id = min(other_id) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
