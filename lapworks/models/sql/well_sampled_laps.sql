-- The clean laps with enough telemetry to be given a style.
-- uses: lap_telemetry, car_laps
SELECT series_id, season, round_number, session_type, driver_number, lap_number, mean_speed,
       full_throttle_share, brake_share
FROM lap_telemetry
JOIN car_laps USING (series_id, season, round_number, session_type, driver_number, lap_number)
WHERE is_clean AND sample_count >= 20 AND full_throttle_share + brake_share IS NOT NULL
