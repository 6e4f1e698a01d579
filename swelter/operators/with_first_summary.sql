-- The input's daily replies with the fields of their first element, or the reason for having none.
SELECT
    * EXCLUDE (elements, reason),
    elements[1] AS fields,
    coalesce(reason, if(json_type(fields) = 'OBJECT', NULL, 'empty_response')) AS reason
FROM (${with_elements: $input})
