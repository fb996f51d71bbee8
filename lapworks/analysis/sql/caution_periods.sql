-- Each session's merged spans of laps under a safety car or red flag.
-- uses: car_laps
WITH spans AS (
    SELECT *, session_time - lap_time::HUGEINT AS since
    FROM car_laps
    WHERE session_time IS NOT NULL AND lap_time > 0
      AND regexp_matches(track_status::VARCHAR, '[4-7]')
), openings AS (
    SELECT DISTINCT series_id, season, round_number, session_type, since, since AS start_time
    FROM spans
    QUALIFY coalesce(since > max(session_time) OVER (
        PARTITION BY series_id, season, round_number, session_type ORDER BY since
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT series_id, season, round_number, session_type,
       rank() OVER (PARTITION BY series_id, season, round_number, session_type ORDER BY start_time)
           AS period_number,
       TRY_CAST(start_time AS BIGINT) AS start_time, max(session_time) AS end_time,
       count(*) AS lap_count, count(DISTINCT driver_number) AS cars,
       bool_or(track_status::VARCHAR LIKE '%5%') AS has_red_flag
FROM spans ASOF JOIN openings USING (series_id, season, round_number, session_type, since)
GROUP BY series_id, season, round_number, session_type, start_time
