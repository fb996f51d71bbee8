-- Bronze laps per driver code as delivered.
-- uses: white_space
WITH spellings AS (
    SELECT series_id, season, driver, count(*) AS lap_count,
           upper(replace(trim(driver, (FROM white_space)), 'ß', 'SS')) AS cleaned_driver
    FROM bronze_laps
    WHERE driver IS NOT NULL
    GROUP BY series_id, season, driver
)
SELECT *, cleaned_driver <> driver AS needs_cleaning,
       rank() OVER (PARTITION BY series_id, season ORDER BY lap_count DESC, driver) AS row_order
FROM spellings
