-- One cleaned feed row per car and lap.
-- uses: lap_versions
SELECT lap_seq AS feed_seq, series_id, season, round_number, session_type, driver_number, driver,
       team, lap_number, session_time, lap_time, stint, tyre_compound, tyre_life, track_status,
       track_position, is_clean
FROM lap_versions
WHERE origin = 'feed' AND is_first
