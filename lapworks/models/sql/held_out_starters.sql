-- The race starters for whom points are predicted, and whether they scored.
-- uses: session_classification, official_results
SELECT series_id, season, round_number, driver_number, official_place AS qualifying_place,
       points > 0 AS scored
FROM session_classification AS race
LEFT JOIN (FROM official_results WHERE session_type = 'Q')
    USING (series_id, season, round_number, driver_number)
WHERE race.session_type = 'R' AND has_laps AND round_number % 4 = 2
