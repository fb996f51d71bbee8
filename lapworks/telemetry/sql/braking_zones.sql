-- Each car's runs of samples with the brake on.
-- uses: samples
WITH marked AS (
    SELECT *, session_time::HUGEINT - lag(session_time) OVER car AS gap,
           NOT coalesce(lag(brake) OVER car AND gap <= 2e9, false) AS opens
    FROM samples
    WHERE brake IS NOT NULL
    WINDOW car AS (PARTITION BY series_id, season, round_number, session_type, driver_number
                   ORDER BY session_time)
    QUALIFY brake
)
SELECT series_id, season, round_number, session_type, driver_number, zone_number,
       min(session_time) AS start_time, max(session_time) AS end_time, count(*) AS sample_count,
       any_value(speed ORDER BY session_time) AS entry_speed, min(speed) AS min_speed
FROM (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY series_id, season, round_number, session_type, driver_number
        ORDER BY session_time) AS zone_number
    FROM marked
)
GROUP BY ALL
