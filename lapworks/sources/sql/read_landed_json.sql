-- JSON lines typed, with null values where the line is broken.
-- uses: located_lines
WITH parsed AS (
    SELECT *, if(json_valid(line_text), line_text, '0') AS doc
    FROM located_lines
    WHERE ends_with(file_path, 'laps.jsonl')
), checked AS (
    SELECT *, json_type(doc) = 'OBJECT' AND list_bool_and([
        field IS NULL OR field = 'null'
            OR (regexp_full_match(field, '-?\d+') AND TRY_CAST(field AS BIGINT) IS NOT NULL)
        FOR field IN json_extract(
            doc, ['$.driver_number', '$.lap_number', '$.session_time', '$.lap_time'])::VARCHAR[]
    ]) AS is_valid
    FROM parsed
)
SELECT line_id, series_id, season, round_number, session_type, is_valid,
       lap ->> '$.driver' AS driver,
       (lap ->> '$.driver_number')::BIGINT AS driver_number,
       lap ->> '$.team' AS team,
       (lap ->> '$.lap_number')::BIGINT AS lap_number,
       (lap ->> '$.session_time')::BIGINT AS session_time,
       (lap ->> '$.lap_time')::BIGINT AS lap_time,
       lap ->> '$.tyre_compound' AS tyre_compound
FROM (SELECT *, if(is_valid, doc, '{}') AS lap FROM checked)
