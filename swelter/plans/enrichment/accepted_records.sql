WITH accepted AS MATERIALIZED (
    SELECT * FROM (${with_decoding: stream_records}) WHERE reason IS NULL
)
SELECT *, ${real_day: obs_date} AS obs_day FROM (${with_enrichment: accepted})
