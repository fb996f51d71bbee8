-- The drivers' championships by the corrected rules.
-- uses: session_classification
SELECT series_id, season, driver_number, sum(points)::BIGINT AS points,
       count(*) FILTER (has_laps) AS sessions,
       count(*) FILTER (session_type = 'R' AND place = 1) AS wins,
       rank() OVER (PARTITION BY series_id, season ORDER BY sum(points) DESC, driver_number)
           AS row_order
FROM session_classification
GROUP BY series_id, season, driver_number
