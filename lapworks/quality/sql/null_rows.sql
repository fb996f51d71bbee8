-- The bronze rows that lack a value in an inspected column.
-- uses: raw_values
SELECT lap_seq, series_id, season, round_number, session_type, driver,
       concat_ws(',',
           if(session_time IS NULL, 'session_time', NULL), if(driver IS NULL, 'driver', NULL),
           if(driver_number IS NULL, 'driver_number', NULL), if(lap_time IS NULL, 'lap_time', NULL),
           if(lap_number IS NULL, 'lap_number', NULL), if(stint IS NULL, 'stint', NULL),
           if(pit_out_time IS NULL, 'pit_out_time', NULL),
           if(pit_in_time IS NULL, 'pit_in_time', NULL),
           if(speed_i1 IS NULL, 'speed_i1', NULL), if(speed_i2 IS NULL, 'speed_i2', NULL),
           if(speed_st IS NULL, 'speed_st', NULL), if(speed_fl IS NULL, 'speed_fl', NULL),
           if(is_personal_best IS NULL, 'is_personal_best', NULL),
           if(tyre_life IS NULL, 'tyre_life', NULL), if(fresh_tyre IS NULL, 'fresh_tyre', NULL),
           if(team IS NULL, 'team', NULL), if(track_status IS NULL, 'track_status', NULL),
           if(track_position IS NULL, 'track_position', NULL),
           if(event_name IS NULL, 'event_name', NULL),
           if(session_type IS NULL, 'session_type', NULL)) AS null_columns,
       len(split(null_columns, ',')) AS null_count
FROM raw_values
WHERE null_columns <> ''
