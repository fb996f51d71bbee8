-- Totals of every bronze session after each championship's newest round is reloaded.
-- uses: candidates, stored_laps
WITH chosen AS (
    SELECT * FROM candidates WHERE ingest_priority = 1 AND feed_rows > 0
), laps AS (
    SELECT *, false AS reloaded
    FROM stored_laps ANTI JOIN chosen USING (series_id, season, round_number, session_type)
    UNION ALL BY NAME
    SELECT *, true AS reloaded
    FROM feed_laps SEMI JOIN chosen USING (series_id, season, round_number, session_type)
)
SELECT series_id, season, round_number, session_type, count(*) AS row_count,
       count(lap_time) AS timed_rows, TRY_CAST(sum(lap_time) AS BIGINT) AS lap_time_sum, reloaded
FROM laps
GROUP BY ALL
