WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
),
bytes AS (
    SELECT doc_id, unnest(range(n_bytes)) AS place, unnest(regexp_extract_all(digits, '..')) AS byte
    FROM texts
),
strings AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS string
    FROM bytes
),
repeats AS (
    SELECT *, length(string) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS is_repeat
    FROM strings
),
covered AS (
    SELECT doc_id, place, byte, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW
    ) AS is_removed
    FROM repeats
),
edges AS (
    SELECT *, is_removed AND NOT lag(is_removed, 1, false) OVER (
        PARTITION BY doc_id ORDER BY place
    ) AS starts_span
    FROM covered
)
SELECT
    doc_id,
    n_bytes,
    count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (starts_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), '')))
        AS kept_sha256
FROM texts LEFT JOIN edges USING (doc_id)
GROUP BY doc_id, n_bytes
