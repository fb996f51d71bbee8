-- Places gained between qualifying and the race over a season.
-- uses: session_classification, official_results
SELECT series_id, season, driver_number, count(*) AS rounds,
       count(*) FILTER (official_place = 1) AS poles,
       avg(official_place) AS mean_qualifying, avg(place) AS mean_finish,
       sum(official_place - place)::BIGINT AS places_gained,
       max(official_place - place) AS best_gain
FROM session_classification AS race
JOIN official_results AS qualifying USING (series_id, season, round_number, driver_number)
WHERE race.session_type = 'R' AND qualifying.session_type = 'Q'
  AND place IS NOT NULL AND official_place IS NOT NULL
GROUP BY ALL
