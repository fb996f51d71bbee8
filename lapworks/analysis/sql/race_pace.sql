-- Each car's pace on clean laps.
-- uses: car_laps
SELECT *, median_s / min(median_s) OVER (PARTITION BY series_id, season, round_number, session_type)
              AS pace_ratio
FROM (
    SELECT series_id, season, round_number, session_type, driver_number, count(*) AS clean_laps,
           median(lap_time / 1e9) AS median_s, avg(lap_time / 1e9) AS mean_s,
           stddev_samp(lap_time / 1e9) AS stddev_s
    FROM car_laps
    WHERE is_clean
    GROUP BY ALL
)
