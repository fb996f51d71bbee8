-- The first five of every official classification.
-- uses: official_results
SELECT series_id, season, round_number, session_type,
       rank() OVER (PARTITION BY series_id, season, round_number, session_type
                    ORDER BY finish_position, abbreviation, driver_number) AS row_order,
       driver_number, abbreviation, team_name, finish_position
FROM official_results
QUALIFY row_order <= 5
