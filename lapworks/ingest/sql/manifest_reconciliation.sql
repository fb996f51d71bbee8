-- Each session's latest successful attempt beside what bronze holds.
-- uses: bronze_inventory, instants
WITH logged AS (
    SELECT * FROM ingest_log JOIN instants ON text = ingested_at_utc
    WHERE run_status = 'success'
    QUALIFY row_number() OVER (PARTITION BY series_id, season, round_number, session_type
                               ORDER BY instant DESC NULLS LAST, attempt_id DESC) = 1
)
SELECT series_id, season, round_number, session_type, attempt_id,
       rows_written AS logged_rows, row_count AS stored_rows,
       CASE WHEN attempt_id IS NULL THEN 'not_logged' WHEN row_count IS NULL THEN 'not_stored'
            WHEN rows_written = row_count THEN 'match' ELSE 'count_differs' END AS verdict
FROM logged FULL JOIN bronze_inventory USING (series_id, season, round_number, session_type)
