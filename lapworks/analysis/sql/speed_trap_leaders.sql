-- The three fastest cars at each trap of each session.
-- uses: car_laps
WITH bests AS (
    SELECT *
    FROM (UNPIVOT car_laps ON speed_i1, speed_i2, speed_fl, speed_st INTO NAME trap VALUE top_speed)
    QUALIFY rank() OVER (
        PARTITION BY series_id, season, round_number, session_type, trap, driver_number
        ORDER BY top_speed DESC, lap_number) = 1
)
SELECT series_id, season, round_number, session_type, trap,
       rank() OVER (PARTITION BY series_id, season, round_number, session_type, trap
                    ORDER BY top_speed DESC, driver_number) AS row_order,
       driver_number, driver, team, lap_number, top_speed
FROM bests
QUALIFY row_order <= 3
