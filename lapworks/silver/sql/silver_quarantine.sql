-- The bronze rows that the classic rules set aside, and why.
-- uses: typed_laps
SELECT lap_seq, raw.series_id, raw.season, raw.round_number, raw.session_type, raw.driver,
       raw.driver_number, raw.lap_number, raw.stint, raw.tyre_life, raw.track_status,
       concat_ws(',',
           if(typed.driver_number IS NULL, 'driver_number', NULL),
           if(typed.lap_number IS NULL, 'lap_number', NULL),
           if(typed.stint IS NULL, 'stint', NULL),
           if(typed.tyre_life IS NULL, 'tyre_life', NULL),
           if(typed.track_status IS NULL, 'track_status', NULL)) AS offending_columns
FROM bronze_laps AS raw JOIN typed_laps AS typed USING (lap_seq)
WHERE origin = 'bronze' AND is_first_delivery AND NOT is_usable
