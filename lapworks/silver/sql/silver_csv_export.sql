-- The cleaned laps as they come back from CSV, repeats included.
-- uses: typed_laps
SELECT lap_seq, series_id, season, round_number, nullif(session_type, '') AS session_type,
       driver_number, nullif(event_name, '') AS event_name, nullif(driver, '') AS driver,
       nullif(team, '') AS team, lap_number, lap_time, nullif(tyre_compound, '') AS tyre_compound,
       speed_st, is_personal_best,
       list_count([sector1_time, sector2_time, sector3_time]) = 3 AS is_sector_complete,
       track_status = 1 AS is_green_flag, nullif(deleted_reason, '') AS deleted_reason
FROM typed_laps
WHERE origin = 'bronze' AND list_count([lap_number, stint, tyre_life, track_status]) = 4
