-- The result of every number in every race and sprint, by the corrected rules.
-- uses: car_laps
WITH ran AS (
    SELECT series_id, season, round_number, session_type, driver_number, true AS has_laps, driver,
           team, lap_number, place, min(lap_time) OVER car AS personal_best
    FROM car_laps
    WHERE session_type IN ('R', 'S')
    WINDOW car AS (PARTITION BY series_id, season, round_number, session_type, driver_number)
    QUALIFY row_number() OVER (car ORDER BY session_time DESC NULLS LAST, lap_number DESC) = 1
), debuts AS (
    SELECT series_id, season, session_type, driver_number, driver, team
    FROM ran
    QUALIFY round_number = min(round_number) OVER (
        PARTITION BY series_id, season, session_type, driver_number)
), absent AS (
    SELECT *, false AS has_laps, 0 AS lap_number
    FROM debuts
    JOIN (SELECT DISTINCT series_id, season, round_number, session_type FROM ran)
        USING (series_id, season, session_type)
    ANTI JOIN ran USING (series_id, season, round_number, session_type, driver_number)
)
SELECT series_id, season, round_number, session_type, driver_number, has_laps, driver, team,
       lap_number, place,
       CASE WHEN place IS NOT NULL THEN 'CLASSIFIED'
            WHEN personal_best IS NOT NULL THEN 'DNF' ELSE 'DNS' END AS outcome,
       coalesce(CASE WHEN place BETWEEN 1 AND 10 THEN if(
           session_type = 'R', [25, 18, 15, 12, 10, 8, 6, 4, 2, 1], [8, 7, 6, 5, 4, 3, 2, 1]
       )[place] END, 0)::BIGINT AS points,
       personal_best,
       personal_best IS NOT NULL AND row_number() OVER (
           PARTITION BY series_id, season, round_number, session_type
           ORDER BY personal_best, driver_number) = 1 AS is_fastest_lap
FROM (FROM ran UNION ALL BY NAME FROM absent)
