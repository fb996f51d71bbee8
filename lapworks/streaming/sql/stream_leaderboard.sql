-- Each car's latest lap and best time in the feed.
-- uses: stream_silver
WITH cars AS (
    SELECT series_id, season, round_number, session_type, driver_number, driver,
           count(*) OVER car AS lap_count, lap_number, session_time,
           TRY_CAST(trunc(track_position) AS BIGINT) AS place,
           min(lap_time) OVER car AS personal_best
    FROM stream_silver
    WINDOW car AS (PARTITION BY series_id, season, round_number, session_type, driver_number)
    QUALIFY rank() OVER (car ORDER BY session_time DESC NULLS LAST, lap_number DESC) = 1
)
SELECT *, personal_best IS NOT NULL AND rank() OVER (
    PARTITION BY series_id, season, round_number, session_type
    ORDER BY personal_best, driver_number) = 1 AS is_fastest_lap
FROM cars
