-- Each car's stints.
-- uses: car_laps
SELECT series_id, season, round_number, session_type, driver_number, stint,
       min(lap_number) AS first_lap, max(lap_number) AS last_lap, count(*) AS lap_count,
       first(tyre_compound ORDER BY uses DESC, tyre_compound) AS tyre_compound,
       first(tyre_life ORDER BY lap_number) AS start_tyre_life,
       first(fresh_tyre ORDER BY lap_number) AS fresh_tyre,
       count(*) FILTER (is_clean) AS clean_laps,
       min(lap_time) FILTER (is_clean) AS best_clean_time,
       avg(lap_time / 1e9) FILTER (is_clean) AS mean_clean_s
FROM (
    SELECT *, count(tyre_compound) OVER (
        PARTITION BY series_id, season, round_number, session_type, driver_number, stint,
                     tyre_compound) AS uses
    FROM car_laps
)
GROUP BY series_id, season, round_number, session_type, driver_number, stint
