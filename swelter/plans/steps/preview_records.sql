SELECT sequence_no, value, enriched
FROM stream_records LEFT JOIN (${stream_enrich_records}) USING (sequence_no)
ORDER BY sequence_no
LIMIT 10
