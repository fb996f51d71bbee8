-- The laps that one incremental run adds to bronze.
-- uses: ingested_laps
SELECT lap_seq, series_id, season, round_number, session_type, driver, driver_number, team,
       session_time, lap_time, make_timestamp(epoch_us(lap_start_date)) AS lap_start_date,
       track_status, event_name, ingested_at_utc
FROM ingested_laps
