-- Every raw lap row with the samples taken during it.
-- uses: typed_laps, samples
SELECT lap_seq, series_id, season, round_number, session_type, driver_number,
       samples.session_time AS sample_time, sampled_at, speed
FROM (SELECT * REPLACE (coalesce(nullif(session_type, ''), 'R') AS session_type) FROM typed_laps)
JOIN samples USING (series_id, season, round_number, session_type, driver_number)
WHERE origin = 'bronze'
  AND (epoch_us(sampled_at) - epoch_us(lap_start_date)) * 1000 BETWEEN 0 AND lap_time::HUGEINT - 1
