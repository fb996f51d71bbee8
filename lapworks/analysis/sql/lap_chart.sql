-- The running order on every lap of every race and sprint.
-- uses: car_laps
WITH chart AS (
    SELECT series_id, season, round_number, session_type, driver_number, lap_number,
           rank() OVER line AS running_order,
           TRY_CAST(session_time::HUGEINT - first(session_time) OVER line AS BIGINT)
               AS gap_to_leader,
           lag(driver_number) OVER line AS ahead_number,
           TRY_CAST(session_time::HUGEINT - lag(session_time) OVER line AS BIGINT) AS gap_ahead
    FROM car_laps
    WHERE session_type IN ('R', 'S') AND session_time IS NOT NULL
    WINDOW line AS (PARTITION BY series_id, season, round_number, session_type, lap_number
                    ORDER BY session_time, driver_number)
)
SELECT chart.*, earlier.running_order - chart.running_order AS places_gained
FROM chart
LEFT JOIN (SELECT * REPLACE (lap_number + 1 AS lap_number) FROM chart) AS earlier
    USING (series_id, season, round_number, session_type, driver_number, lap_number)
