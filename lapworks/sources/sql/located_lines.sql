-- The delivered lines that are not blank, with the session that their path names.
-- uses: white_space
SELECT line_id, file_path, line_text,
       TRY_CAST(regexp_extract(file_path, '(^|/)series=([+-]?\d+)/', 2) AS BIGINT) AS series_id,
       TRY_CAST(regexp_extract(file_path, '(^|/)season=([+-]?\d+)/', 2) AS INTEGER) AS season,
       TRY_CAST(regexp_extract(file_path, '(^|/)round=([+-]?\d+)/', 2) AS INTEGER) AS round_number,
       if(regexp_matches(file_path, '(^|/)sprint_[^/]*$'), 'S', 'R') AS session_type
FROM landed_lines
WHERE trim(line_text, (FROM white_space)) <> ''
