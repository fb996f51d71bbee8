-- Each season's entries per session type, with the rounds they missed.
-- uses: car_laps
WITH entries AS (
    SELECT series_id, season, session_type, driver_number, driver, team,
           list(DISTINCT round_number) AS present
    FROM car_laps
    GROUP BY ALL
), programmes AS (
    SELECT series_id, season, session_type, list_sort(list(DISTINCT round_number)) AS held
    FROM car_laps
    GROUP BY ALL
)
SELECT series_id, season, session_type,
       rank() OVER (PARTITION BY series_id, season, session_type
                    ORDER BY driver_number, driver, team) AS row_order,
       driver_number, driver, team, len(present) AS sessions_present,
       list_min(present) AS first_round, list_max(present) AS last_round,
       len(held) - len(present) AS sessions_missed,
       coalesce(array_to_string([n FOR n IN held IF NOT list_contains(present, n)], ','), '')
           AS missed_rounds
FROM entries JOIN programmes USING (series_id, season, session_type)
