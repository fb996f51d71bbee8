-- The quickest car over each 200 metres of every session's fastest laps.
-- uses: speed_delta_by_distance
WITH starts AS (
    SELECT * REPLACE (mark_m + 200 AS mark_m) FROM speed_delta_by_distance
), stretches AS (
    SELECT series_id, season, round_number, session_type, mark_m AS end_m, driver_number,
           round(ends.elapsed_s - if(mark_m = 200, 0, starts.elapsed_s), 6) AS time_s
    FROM speed_delta_by_distance AS ends
    LEFT JOIN starts USING (series_id, season, round_number, session_type, driver_number, mark_m)
    WHERE mark_m % 200 = 0
)
SELECT *, lead(time_s) OVER stretch - time_s AS margin_s
FROM stretches
WHERE time_s > 0
WINDOW stretch AS (PARTITION BY series_id, season, round_number, session_type, end_m
                   ORDER BY time_s, driver_number)
QUALIFY rank() OVER stretch = 1
