SELECT sequence_no, station_code, enriched FROM (${stream_enrich_records})
