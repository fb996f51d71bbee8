-- What becomes of each lap that was held at the run time, when the calendar is judged again.
-- uses: stream_ingest_bronze, calendar, instants, bronze_inventory
WITH due AS (
    SELECT series_id, season, round_number, unnest(['R', 'S']) AS session_type, event_name, instant
    FROM calendar JOIN instants ON text = event_date
    WHERE instant <= TIMESTAMP '2026-09-20'
)
SELECT feed_seq, series_id, season, round_number, session_type, driver, driver_number,
       session_time, lap_time,
       CASE WHEN instant IS NULL THEN 'held' WHEN row_count > 0 THEN 'skipped'
            ELSE 'released' END AS outcome,
       if(outcome = 'released', due.event_name, NULL) AS event_name,
       if(outcome = 'released', '2026-09-20T00:00:00+00:00', NULL) AS ingested_at_utc
FROM feed_laps
SEMI JOIN (FROM stream_ingest_bronze WHERE route = 'held')
    USING (series_id, season, round_number, session_type)
LEFT JOIN due USING (series_id, season, round_number, session_type)
LEFT JOIN bronze_inventory USING (series_id, season, round_number, session_type)
