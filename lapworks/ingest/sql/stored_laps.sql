-- Bronze rows under the type of the stored session that they belong to.
-- uses: white_space
SELECT * REPLACE (if(upper(trim(session_type, (FROM white_space))) = 'S', 'S', 'R') AS session_type)
FROM bronze_laps
