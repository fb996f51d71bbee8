-- Stops made one to three laps before the car ahead stopped, and their outcome.
-- uses: pit_stops, lap_chart
WITH chart AS (
    SELECT *, (series_id, season, round_number) AS race FROM lap_chart WHERE session_type = 'R'
), stops AS (
    SELECT *, (series_id, season, round_number) AS race FROM pit_stops WHERE session_type = 'R'
), attempts AS (
    SELECT own.race, own.series_id, own.season, own.round_number, own.driver_number, own.lap_number,
           ahead_number AS rival_number, min(rival.lap_number) AS rival_lap, gap_ahead AS gap_before
    FROM stops AS own
    JOIN chart ON chart.race = own.race AND chart.driver_number = own.driver_number
              AND chart.lap_number = own.lap_number - 1
    JOIN stops AS rival ON rival.race = own.race AND rival.driver_number = ahead_number
                       AND rival.lap_number >= own.lap_number
    GROUP BY ALL
)
SELECT attempts.* EXCLUDE (race),
       CASE sign(own.running_order - rival.running_order)
            WHEN -1 THEN 'ahead' WHEN 1 THEN 'behind' ELSE 'unknown' END AS outcome
FROM attempts
LEFT JOIN chart AS own ON own.race = attempts.race AND own.lap_number = rival_lap + 1
                      AND own.driver_number = attempts.driver_number
LEFT JOIN chart AS rival ON rival.race = attempts.race AND rival.lap_number = rival_lap + 1
                        AND rival.driver_number = rival_number
WHERE rival_lap - attempts.lap_number BETWEEN 1 AND 3
