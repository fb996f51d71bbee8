-- The lap time lost per lap of tyre age, fitted within runs.
-- uses: car_laps
WITH centred AS (
    SELECT *, tyre_life - avg(tyre_life) OVER run AS x,
           (lap_time - avg(lap_time) OVER run) / 1e9 AS y
    FROM car_laps
    WHERE session_type = 'R' AND is_clean AND tyre_compound IS NOT NULL
    WINDOW run AS (
        PARTITION BY series_id, season, round_number, driver_number, stint, tyre_compound)
    QUALIFY count(DISTINCT tyre_life) OVER run >= 3
)
SELECT series_id, season, round_number, tyre_compound,
       count(DISTINCT (driver_number, stint)) AS runs, count(*) AS lap_count,
       sum(x * y) / sum(x * x) AS loss_per_lap_s
FROM centred
GROUP BY ALL
