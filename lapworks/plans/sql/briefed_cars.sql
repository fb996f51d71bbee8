-- The result, best lap and trace of every car in qualifying and race at the places looked up.
-- uses: lookup_event, official_results, driver_fastest_lap, speed_trace
WITH results AS (
    SELECT *, rank() OVER (PARTITION BY series_id, season, round_number, session_type
                           ORDER BY finish_position, abbreviation, driver_number) AS result_order
    FROM official_results
), traces AS (
    SELECT series_id, season, round_number, session_type, driver_number, count(*) AS readings,
           max(speed) AS top_speed, last(distance_m ORDER BY sample_time) AS distance_m
    FROM speed_trace
    GROUP BY ALL
)
SELECT search_term, series_id, season, round_number, session_type, driver_number, event_name,
       result_order, abbreviation, team_name, finish_position, driver, lap_number, lap_time,
       coalesce(readings, 0) AS sample_count, top_speed, distance_m
FROM (
    FROM results FULL JOIN driver_fastest_lap
        USING (series_id, season, round_number, session_type, driver_number)
)
LEFT JOIN traces USING (series_id, season, round_number, session_type, driver_number)
JOIN lookup_event USING (series_id, season, round_number)
WHERE session_type IN ('Q', 'R')
