-- Each person's career record in a series.
-- uses: session_classification
WITH starts AS (
    SELECT *, session_type = 'R' AS is_race
    FROM session_classification
    WHERE has_laps AND driver IS NOT NULL
), islands AS (
    SELECT *, rank() OVER (PARTITION BY series_id, driver, is_race
                           ORDER BY season, round_number, driver_number)
            - rank() OVER (PARTITION BY series_id, driver, is_race, points > 0
                           ORDER BY season, round_number, driver_number) AS island
    FROM starts
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY series_id, driver, is_race, points > 0, island) AS run
    FROM islands
)
SELECT series_id, driver, count(DISTINCT season) AS seasons, sum(points)::BIGINT AS points,
       count(*) FILTER (is_race) AS races,
       count(*) FILTER (is_race AND place = 1) AS wins,
       count(*) FILTER (is_race AND place IN (1, 2, 3)) AS podiums,
       count(*) FILTER (is_race AND outcome = 'DNF') AS retirements,
       count(*) FILTER (is_race AND is_fastest_lap) AS fastest_laps,
       max(if(is_race AND runs.points > 0, run, 0)) AS longest_scoring_run
FROM runs
GROUP BY series_id, driver
