-- Bronze with NaN turned into null.
-- NaN is tested through text, or DuckDB would trust Parquet statistics that leave it out.
SELECT * EXCLUDE (
           lap_number, stint, tyre_life, track_position, speed_i1, speed_i2, speed_fl, speed_st),
       if(isnan(COLUMNS('^(lap_number|stint|tyre_life|track_position|speed_..)$')::VARCHAR::DOUBLE),
          NULL, COLUMNS('^(lap_number|stint|tyre_life|track_position|speed_..)$')) AS '\0'
FROM bronze_laps
