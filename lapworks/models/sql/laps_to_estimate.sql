-- The laps whose straight-line speed is missing or hidden.
-- uses: car_laps
SELECT series_id, season, round_number, session_type, driver_number, lap_number,
       speed_st AS actual_speed
FROM car_laps
WHERE speed_st IS NULL OR (lap_number + driver_number) % 10 = 0
