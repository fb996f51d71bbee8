-- Every lap's samples that have a speed, with the metres covered since the one before.
-- uses: car_laps, samples
SELECT series_id, season, round_number, session_type, driver_number, lap_number, driver, lap_time,
       samples.session_time AS sample_time, speed, throttle, brake,
       car_laps.session_time - lap_time::HUGEINT AS lap_start,
       speed / 3.6::DOUBLE * ((sample_time - coalesce(lag(samples.session_time) OVER (
           PARTITION BY lap_seq ORDER BY samples.session_time), lap_start)) / 1e9) AS step_m
FROM car_laps JOIN samples USING (series_id, season, round_number, session_type, driver_number)
WHERE samples.session_time BETWEEN lap_start AND car_laps.session_time
  AND speed IS NOT NULL
