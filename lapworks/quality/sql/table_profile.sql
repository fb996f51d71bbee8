-- The type and null count of every bronze column in every championship.
-- uses: raw_values
WITH counts AS (
    SELECT series_id AS of_series, season AS of_season, count(*) AS row_count,
           count(COLUMNS(*)) AS '\0'
    FROM raw_values
    GROUP BY raw_values.series_id, raw_values.season
)
SELECT of_series AS series_id, of_season AS season, column_name,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(split_part(column_type, ' ', 1)) END AS data_type,
       row_count, row_count - filled_count AS null_count, filled_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (of_series, of_season, row_count))
      INTO NAME column_name VALUE filled_count)
JOIN (DESCRIBE bronze_laps) USING (column_name)
