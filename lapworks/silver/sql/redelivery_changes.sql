-- How the feed's laps differ from the stored ones, for sessions that both have.
-- uses: lap_versions
WITH laps AS (
    SELECT series_id, season, round_number, session_type, driver_number, lap_number,
           bool_or(origin = 'bronze') AS stored, bool_or(origin = 'feed') AS fed,
           count(DISTINCT (session_time, lap_time, track_position)) AS versions
    FROM lap_versions
    WHERE is_first
    GROUP BY ALL
)
SELECT series_id, season, round_number, session_type,
       count(*) FILTER (NOT stored) AS added_laps,
       count(*) FILTER (NOT fed) AS removed_laps,
       count(*) FILTER (versions = 2) AS changed_laps,
       count(*) FILTER (stored AND fed AND versions = 1) AS same_laps,
       added_laps + removed_laps + changed_laps > 0 AS needs_reload
FROM laps
GROUP BY series_id, season, round_number, session_type
HAVING bool_or(stored) AND bool_or(fed)
