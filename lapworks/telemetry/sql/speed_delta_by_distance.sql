-- Each trace interpolated every 50 metres, beside the session's quickest one.
-- uses: speed_trace, driver_fastest_lap
WITH points AS (
    SELECT series_id, season, round_number, session_type, driver_number, lap_time, speed,
           distance_m, (sample_time - (session_time - lap_time::HUGEINT)) / 1e9 AS elapsed_s,
           dense_rank() OVER (ORDER BY series_id, season, round_number, session_type, driver_number)
               AS car
    FROM speed_trace
    JOIN driver_fastest_lap USING (series_id, season, round_number, session_type, driver_number)
    QUALIFY sample_time = min(sample_time) OVER (
        PARTITION BY series_id, season, round_number, session_type, driver_number, distance_m)
), cars AS (
    SELECT series_id, season, round_number, session_type, driver_number, car,
           generate_series(50 * greatest(ceil(min(distance_m) / 50), 1)::BIGINT,
                           floor(max(distance_m))::BIGINT, 50) AS marks,
           first(driver_number) OVER (PARTITION BY series_id, season, round_number, session_type
                                      ORDER BY lap_time, driver_number) AS reference_number
    FROM points
    GROUP BY series_id, season, round_number, session_type, driver_number, car, lap_time
), marks AS (
    SELECT mark.*,
           coalesce((mark_m - below.distance_m) / nullif(above.distance_m - below.distance_m, 0), 0)
               AS share,
           below.speed + share * (above.speed - below.speed) AS speed,
           below.elapsed_s + share * (above.elapsed_s - below.elapsed_s) AS elapsed_s
    FROM (SELECT * EXCLUDE (marks), unnest(marks) AS mark_m FROM cars) AS mark
    ASOF JOIN points AS below ON below.car = mark.car AND mark_m >= below.distance_m
    ASOF JOIN points AS above ON above.car = mark.car AND mark_m <= above.distance_m
)
SELECT series_id, season, round_number, session_type, marks.driver_number, mark_m, marks.speed,
       marks.elapsed_s, marks.reference_number, quickest.speed AS reference_speed,
       quickest.elapsed_s AS reference_elapsed_s
FROM marks
LEFT JOIN (FROM marks WHERE driver_number = reference_number) AS quickest
    USING (series_id, season, round_number, session_type, mark_m)
