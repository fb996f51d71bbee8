-- Every bronze and feed row with its text and numbers cleaned. Nothing is removed.
-- NaN is tested through text, or DuckDB would trust Parquet statistics that leave it out.
-- uses: white_space
WITH raw AS (
    SELECT 'bronze' AS origin, * FROM bronze_laps
    UNION ALL BY NAME
    SELECT 'feed' AS origin, feed_seq AS lap_seq, * FROM feed_laps
), bare AS (
    SELECT origin, lap_seq, series_id, season, round_number, session_time, lap_time, landed_at,
           COLUMNS('^(pit_(in|out)|sector\d)_time$'), is_personal_best, fresh_tyre, is_deleted,
           lap_start_date, deleted_reason,
           row_number() OVER (
               PARTITION BY origin, series_id, season, round_number, raw.driver,
                            if(isnan(raw.lap_number), NULL, raw.lap_number)
               ORDER BY lap_seq) = 1 AS is_first_delivery,
           trim(team, (FROM white_space)) AS team,
           upper(replace(trim(COLUMNS('^(driver|tyre_compound|event_name|session_type)$'),
                              (FROM white_space)), 'ß', 'SS')) AS '\0',
           trim(COLUMNS('^(driver_number|track_status)$'), (FROM white_space)) AS '\0',
           TRY_CAST(trunc(COLUMNS('^(lap_number|stint|tyre_life)$')) AS BIGINT) AS '\0',
           if(isnan(COLUMNS('^(speed_..|track_position)$')::VARCHAR::DOUBLE), NULL,
              COLUMNS('^(speed_..|track_position)$')) AS '\0'
    FROM raw
), typed AS (
    SELECT * EXCLUDE (driver_number, track_status), [
        CASE WHEN regexp_full_match(text, '[+-]?\d+(\.\d*)?')
             THEN TRY_CAST(split_part(text, '.', 1) AS BIGINT)
             WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(trunc(TRY_CAST(text AS DOUBLE)) AS BIGINT) END
        FOR text IN [driver_number, track_status]] AS numbers
    FROM bare
)
SELECT * EXCLUDE (numbers), numbers[1] AS driver_number, numbers[2] AS track_status,
       list_count(numbers || [lap_number, stint, tyre_life]) = 5 AS is_usable,
       TRY_CAST(trunc(track_position) AS BIGINT) AS place
FROM typed
