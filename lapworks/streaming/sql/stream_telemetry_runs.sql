-- Each car's runs of samples at most 5 seconds apart.
-- uses: samples
WITH marked AS (
    SELECT *, if(sampled_at - lag(sampled_at) OVER (
        PARTITION BY series_id, season, round_number, session_type, driver_number
        ORDER BY sampled_at) <= INTERVAL 5 SECOND, NULL, sampled_at) AS opening
    FROM samples
)
SELECT series_id, season, round_number, session_type, driver_number, run_start,
       max(sampled_at) AS run_end, count(*) AS sample_count, max(speed) AS max_speed
FROM (
    SELECT *, max(opening) OVER (
        PARTITION BY series_id, season, round_number, session_type, driver_number
        ORDER BY sampled_at) AS run_start
    FROM marked
)
GROUP BY ALL
