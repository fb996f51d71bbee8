-- Places derived from laps beside the official ones, in sessions that have both.
-- uses: session_classification, official_results
SELECT series_id, season, round_number, session_type, driver_number, place AS derived_place,
       official_place, finish_status,
       CASE WHEN result_id IS NULL THEN 'laps_only' WHEN has_laps IS NULL THEN 'results_only'
            WHEN place IS NOT DISTINCT FROM official_place THEN 'agree' ELSE 'differ' END AS verdict
FROM (FROM session_classification WHERE has_laps)
FULL JOIN official_results USING (series_id, season, round_number, session_type, driver_number)
WINDOW field AS (PARTITION BY series_id, season, round_number, session_type)
QUALIFY count(has_laps) OVER field > 0 AND count(result_id) OVER field > 0
