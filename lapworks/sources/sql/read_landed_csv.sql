-- CSV lines typed by their file's header, with null values where the line is broken.
-- uses: located_lines
WITH lines AS (
    SELECT *, first(line_text) OVER (PARTITION BY file_path ORDER BY line_id) AS header,
           [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] AS fields,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS is_well_formed
    FROM located_lines
    WHERE ends_with(file_path, 'laps.csv')
), records AS (
    SELECT *, first(fields) OVER (PARTITION BY file_path ORDER BY line_id) AS names
    FROM lines
    QUALIFY line_text <> header
), checked AS (
    SELECT *, is_well_formed AND len(fields) = len(names) AND list_bool_and([
        field IS NULL
            OR (regexp_full_match(field, '[+-]?\d+') AND TRY_CAST(field AS BIGINT) IS NOT NULL)
        FOR field IN [
            fields[list_position(names, name)]
            FOR name IN ['driver_number', 'lap_number', 'session_time', 'lap_time']]
    ]) AS is_valid
    FROM records
)
SELECT line_id, series_id, season, round_number, session_type, is_valid,
       lap[list_position(names, 'driver')] AS driver,
       lap[list_position(names, 'driver_number')]::BIGINT AS driver_number,
       lap[list_position(names, 'team')] AS team,
       lap[list_position(names, 'lap_number')]::BIGINT AS lap_number,
       lap[list_position(names, 'session_time')]::BIGINT AS session_time,
       lap[list_position(names, 'lap_time')]::BIGINT AS lap_time,
       lap[list_position(names, 'tyre_compound')] AS tyre_compound
FROM (SELECT *, if(is_valid, fields, []) AS lap FROM checked)
