-- Each person's spells with one team.
-- uses: session_classification
WITH starts AS (
    SELECT * FROM session_classification
    WHERE session_type = 'R' AND has_laps AND driver IS NOT NULL AND team IS NOT NULL
    QUALIFY driver_number = min(driver_number) OVER (
        PARTITION BY series_id, season, round_number, driver)
), islands AS (
    SELECT *, rank() OVER (PARTITION BY series_id, driver ORDER BY season, round_number)
            - rank() OVER (PARTITION BY series_id, driver, team ORDER BY season, round_number)
              AS island
    FROM starts
), spells AS (
    SELECT series_id, driver, team, min(season) AS from_season,
           first(round_number ORDER BY season, round_number) AS from_round, count(*) AS races
    FROM islands
    GROUP BY series_id, driver, team, island
)
SELECT series_id, driver, rank() OVER career AS spell_number, team, from_season, from_round,
       lead(from_season) OVER career AS until_season, lead(from_round) OVER career AS until_round,
       races, until_season IS NULL AS is_current
FROM spells
WINDOW career AS (PARTITION BY series_id, driver ORDER BY from_season, from_round)
