-- Silver by the corrected rules.
-- uses: car_laps
SELECT lap_seq, series_id, season, round_number, session_type, driver_number, event_name, driver,
       team, lap_number, session_time, lap_time, stint, pit_out_time, pit_in_time, sector1_time,
       sector2_time, sector3_time, speed_i1, speed_i2, speed_fl, speed_st, is_personal_best,
       tyre_compound, tyre_life, fresh_tyre, track_status, track_position, is_clean
FROM car_laps
