-- The clean race laps whose time is predicted, with the mean of the car's earlier ones.
-- uses: car_laps
SELECT series_id, season, round_number, driver_number, lap.lap_number,
       lap.lap_time / 1e9 AS actual_s, avg(earlier.lap_time / 1e9) AS baseline_s
FROM car_laps AS lap
JOIN car_laps AS earlier USING (series_id, season, round_number, session_type, driver_number)
WHERE session_type = 'R' AND round_number % 4 = 2
  AND lap.is_clean AND earlier.is_clean AND earlier.lap_number < lap.lap_number
GROUP BY ALL
