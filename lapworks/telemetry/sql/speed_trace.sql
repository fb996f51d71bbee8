-- Speed against distance on each car's fastest lap.
-- uses: lap_samples, driver_fastest_lap
SELECT series_id, season, round_number, session_type, driver_number, sample_time, driver,
       lap_number, speed,
       sum(step_m) OVER (PARTITION BY series_id, season, round_number, session_type, driver_number
                         ORDER BY sample_time) AS distance_m
FROM lap_samples SEMI JOIN driver_fastest_lap
    USING (series_id, season, round_number, session_type, driver_number, lap_number)
