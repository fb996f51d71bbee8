-- Each lap's samples summarised.
-- uses: lap_samples
SELECT series_id, season, round_number, session_type, driver_number, lap_number,
       count(*) AS sample_count, max(speed) AS max_speed, avg(speed) AS mean_speed,
       sum(step_m) AS distance_m,
       count(*) FILTER (throttle BETWEEN 98 AND 100)
           / nullif(count(*) FILTER (throttle BETWEEN 0 AND 100), 0) AS full_throttle_share,
       count(*) FILTER (brake) / nullif(count(brake), 0) AS brake_share
FROM lap_samples
GROUP BY ALL
