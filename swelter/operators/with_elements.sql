-- The input's replies with the elements of their body, or the reason why there are none.
WITH documents AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS document FROM $input
)
SELECT
    * EXCLUDE (document),
    CASE
        WHEN http_status IS NULL THEN 'no_reply'
        WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
        WHEN json_type(document) IS DISTINCT FROM 'ARRAY' THEN 'bad_body'
    END AS reason,
    if(reason IS NULL, json_extract(document, '$[*]'), NULL) AS elements
FROM documents
