-- Each car's quickest lap among its personal bests.
-- uses: car_laps
SELECT series_id, season, round_number, session_type, driver_number, driver, team, lap_number,
       lap_time, session_time, sector1_time, sector2_time, sector3_time, speed_st, tyre_compound,
       tyre_life,
       TRY_CAST(lap_time::HUGEINT - min(lap_time) OVER (
           PARTITION BY series_id, season, round_number, session_type) AS BIGINT) AS gap_to_best
FROM car_laps
WHERE is_personal_best AND lap_time IS NOT NULL
QUALIFY rank() OVER (PARTITION BY series_id, season, round_number, session_type, driver_number
                     ORDER BY lap_time, lap_number) = 1
