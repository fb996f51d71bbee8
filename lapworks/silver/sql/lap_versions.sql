-- Usable bronze and feed rows by the corrected rules, numbered within each car's lap.
-- uses: typed_laps
SELECT *,
       coalesce(lap_time > 0 AND lap_number > 1 AND track_status = 1 AND pit_in_time IS NULL
                AND pit_out_time IS NULL AND NOT coalesce(is_deleted, false), false) AS is_clean,
       row_number() OVER (lap ORDER BY lap_seq) = 1 AS is_first,
       row_number() OVER (lap ORDER BY landed_at DESC, lap_seq DESC) = 1 AS is_latest
FROM (SELECT * REPLACE (coalesce(nullif(session_type, ''), 'R') AS session_type) FROM typed_laps)
WHERE is_usable
WINDOW lap AS (
    PARTITION BY origin, series_id, season, round_number, session_type, driver_number, lap_number)
