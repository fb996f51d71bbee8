-- The spells in which one car was the first to complete each lap.
-- uses: lap_chart
WITH led AS (
    SELECT *, rank() OVER (PARTITION BY series_id, season, round_number, session_type
                           ORDER BY lap_number)
            - rank() OVER (PARTITION BY series_id, season, round_number, session_type, driver_number
                           ORDER BY lap_number) AS island
    FROM lap_chart
    WHERE running_order = 1
)
SELECT series_id, season, round_number, session_type,
       rank() OVER (PARTITION BY series_id, season, round_number, session_type
                    ORDER BY min(lap_number)) AS spell_number,
       driver_number, min(lap_number) AS first_lap, max(lap_number) AS last_lap,
       count(*) AS laps_led
FROM led
GROUP BY series_id, season, round_number, session_type, driver_number, island
