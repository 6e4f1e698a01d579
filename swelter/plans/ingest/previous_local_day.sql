SELECT
    run_id,
    timezone('America/Sao_Paulo', make_timestamptz(epoch_us(invoked_at)))::DATE AS local_day,
    local_day - 1 AS target_day
FROM ingest_runs
