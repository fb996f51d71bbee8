-- Race finishes against teammates over a season.
-- uses: session_classification
WITH cars AS (
    SELECT *, count(*) OVER squad - 1 AS mates,
           rank() OVER (squad ORDER BY place NULLS LAST) - 1 AS lost,
           rank() OVER (squad ORDER BY place DESC NULLS FIRST) - 1 AS won
    FROM session_classification
    WHERE session_type = 'R' AND has_laps AND team IS NOT NULL
    WINDOW squad AS (PARTITION BY series_id, season, round_number, team)
)
SELECT series_id, season, team, driver_number, count(*) AS races, sum(won)::BIGINT AS wins,
       sum(lost)::BIGINT AS losses, sum(mates - won - lost)::BIGINT AS draws
FROM cars
WHERE mates > 0
GROUP BY ALL
