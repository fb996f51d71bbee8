-- The elements of the published report arrays.
-- uses: round_report
SELECT series_id, season, round_number, session_type, row_order - 1 AS array_index, event_name,
       driver_number, driver, team, lap_number, position_text, points,
       personal_best // 1000000 AS personal_best_ms, is_fastest_lap
FROM round_report
