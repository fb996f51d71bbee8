-- Past ingest attempts counted by outcome.
WITH marked AS (
    SELECT *, starts_with(run_status, 'failed') AS failed,
           lower(run_status) LIKE '%session type%'
               AND lower(run_status) LIKE '%does not exist%' AS no_such_session,
           bool_or(run_status IN ('success', 'skipped_exists'))
               OVER (PARTITION BY series_id, season, round_number, session_type) AS settled
    FROM (SELECT DISTINCT * FROM ingest_log)
)
SELECT series_id, season, session_type, count(*) AS attempts,
       count(*) FILTER (run_status = 'success') AS successes,
       count(*) FILTER (run_status = 'skipped_exists') AS skips,
       count(*) FILTER (failed) AS failures,
       count(*) FILTER (failed AND no_such_session) AS missing_sessions,
       failures - missing_sessions AS real_failures,
       count(DISTINCT round_number) FILTER (failed AND NOT no_such_session AND NOT settled)
           AS open_rounds
FROM marked
GROUP BY series_id, season, session_type
