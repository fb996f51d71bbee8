-- Clean laps more than five median deviations from their session's median.
-- uses: car_laps
WITH centred AS (
    SELECT series_id, season, round_number, session_type, driver_number, lap_number, lap_time,
           median(lap_time::DOUBLE) OVER (
               PARTITION BY series_id, season, round_number, session_type) AS median_time
    FROM car_laps
    WHERE is_clean
)
SELECT *, median(abs(lap_time - median_time)) OVER (
              PARTITION BY series_id, season, round_number, session_type) AS median_deviation,
       if(lap_time < median_time, 'fast', 'slow') AS direction
FROM centred
QUALIFY median_deviation > 0 AND abs(lap_time - median_time) > 5 * median_deviation
