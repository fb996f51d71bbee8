-- The official results that differ in place or status from the car's previous one.
WITH versions AS (
    SELECT DISTINCT *, TRY_CAST(trunc(finish_position) AS BIGINT) AS place,
           CASE WHEN session_type = 'R' AND place BETWEEN 1 AND 10
                THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][place]
                WHEN session_type = 'S' AND place BETWEEN 1 AND 8 THEN 9 - place
                ELSE 0 END AS points
    FROM session_results
)
SELECT series_id, season, round_number, session_type, driver_number, result_id,
       make_timestamp(epoch_us(published_at)) AS published_at,
       lag(place) OVER car AS old_place, place AS new_place,
       lag(finish_status) OVER car AS old_status, finish_status AS new_status,
       points - lag(points) OVER car AS points_change
FROM versions
WINDOW car AS (
    PARTITION BY series_id, season, round_number, session_type, driver_number ORDER BY result_id)
QUALIFY rank() OVER car > 1
    AND (old_place IS DISTINCT FROM new_place OR old_status IS DISTINCT FROM new_status)
