-- The race laps for which a stop is predicted, and whether there was one.
-- uses: car_laps
SELECT series_id, season, round_number, driver_number, lap_number, pit_in_time IS NOT NULL AS pitted
FROM car_laps
WHERE session_type = 'R' AND round_number % 4 = 2
