-- The drivers' championships with ties broken by how often each race place was taken.
-- uses: session_classification, corrected_standings
WITH taken AS (
    SELECT series_id, season, driver_number, place, count(*) AS times
    FROM session_classification
    WHERE session_type = 'R' AND place IS NOT NULL
    GROUP BY ALL
), records AS (
    SELECT series_id, season, driver_number, min(place) AS best_place,
           list([-place, times] ORDER BY place) AS merit
    FROM taken
    GROUP BY ALL
)
SELECT series_id, season, driver_number, points, wins, best_place,
       count(*) OVER (PARTITION BY series_id, season, points) > 1 AS is_tied,
       rank() OVER (PARTITION BY series_id, season
                    ORDER BY points DESC, merit DESC NULLS LAST, driver_number) AS row_order
FROM corrected_standings LEFT JOIN records USING (series_id, season, driver_number)
