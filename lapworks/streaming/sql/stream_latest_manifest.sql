-- The latest attempt of each championship and session type.
-- uses: instants
SELECT series_id, season, session_type, attempt_id, round_number, rows_written, run_status,
       file_path, instant AS attempted_at, run_status LIKE 'failed%' AS is_failed
FROM ingest_log JOIN instants ON text = ingested_at_utc
QUALIFY row_number() OVER (PARTITION BY series_id, season, session_type
                           ORDER BY instant DESC NULLS LAST, attempt_id DESC) = 1
