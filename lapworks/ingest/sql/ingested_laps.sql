-- The feed rows of each championship's newest missing race and sprint that have laps.
-- uses: candidates
WITH chosen AS (
    SELECT * FROM candidates
    WHERE stored_rows = 0 AND feed_rows > 0
    QUALIFY round_number = max(round_number) OVER (PARTITION BY series_id, season, session_type)
)
SELECT feed_seq AS lap_seq, feed_laps.* EXCLUDE (feed_seq, landed_at), event_name,
       '2026-09-01T00:00:00+00:00' AS ingested_at_utc
FROM feed_laps JOIN chosen USING (series_id, season, round_number, session_type)
