-- Each car's best sectors and the lap they add up to.
-- uses: car_laps
WITH cars AS (
    SELECT series_id, season, round_number, session_type, driver_number,
           min(if(sector1_time > 0, sector1_time, NULL)) AS best_sector1,
           min(if(sector2_time > 0, sector2_time, NULL)) AS best_sector2,
           min(if(sector3_time > 0, sector3_time, NULL)) AS best_sector3,
           min(if(lap_time > 0, lap_time, NULL)) AS best_lap
    FROM car_laps
    WHERE NOT coalesce(is_deleted, false)
    GROUP BY ALL
)
SELECT *, TRY_CAST(best_sector1::HUGEINT + best_sector2 + best_sector3 AS BIGINT) AS ideal_time,
       best_lap - ideal_time AS time_left,
       TRY_CAST(min(best_sector1::HUGEINT) OVER field + min(best_sector2) OVER field
                + min(best_sector3) OVER field AS BIGINT) AS session_ideal
FROM cars
WINDOW field AS (PARTITION BY series_id, season, round_number, session_type)
