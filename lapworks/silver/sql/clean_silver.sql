-- Silver by the classic rules.
-- uses: typed_laps
SELECT lap_seq, series_id, season, round_number, session_type, driver_number, event_name, driver,
       team, lap_number, session_time, lap_time, stint, pit_out_time, pit_in_time, sector1_time,
       sector2_time, sector3_time, speed_i1, speed_i2, speed_fl, speed_st, is_personal_best,
       tyre_compound, tyre_life, fresh_tyre, track_status, track_position,
       lap_time IS NOT NULL AS is_lap_time_not_na,
       pit_out_time IS NOT NULL AS is_pit_out_time_not_na,
       pit_in_time IS NOT NULL AS is_pit_in_time_not_na,
       sector1_time IS NOT NULL AS is_s1_notna,
       sector2_time IS NOT NULL AS is_s2_notna,
       sector3_time IS NOT NULL AS is_s3_notna,
       is_s1_notna AND is_s2_notna AND is_s3_notna AS is_sector_complete,
       list_count([speed_i1, speed_i2, speed_fl, speed_st]) = 4 AS is_speed_complete,
       track_status = 1 AS is_green_flag,
       track_position IS NOT NULL AS is_position_not_na
FROM typed_laps
WHERE origin = 'bronze' AND is_first_delivery AND is_usable
