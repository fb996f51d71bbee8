-- The results of each sequence of compounds in each race.
-- uses: stint_summary, session_classification
SELECT series_id, season, round_number, strategy, count(*) AS cars, count(place) AS classified,
       min(place) AS best_place, avg(place) AS mean_place, sum(points)::BIGINT AS points
FROM (
    SELECT series_id, season, round_number, session_type, driver_number,
           string_agg(coalesce(tyre_compound, 'UNKNOWN'), '>' ORDER BY stint) AS strategy
    FROM stint_summary
    WHERE session_type = 'R'
    GROUP BY ALL
) JOIN session_classification USING (series_id, season, round_number, session_type, driver_number)
GROUP BY ALL
