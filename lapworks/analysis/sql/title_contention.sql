-- Who can still win each championship.
-- uses: calendar, session_classification, corrected_standings
WITH remaining AS (
    SELECT series_id, season, sum(worth)::BIGINT AS worth
    FROM (
        SELECT *, 'R' AS session_type, 25 AS worth FROM calendar
        UNION ALL
        SELECT *, 'S', 8 FROM calendar WHERE event_format = 'sprint'
    ) ANTI JOIN session_classification USING (series_id, season, round_number, session_type)
    GROUP BY ALL
), drivers AS (
    SELECT series_id, season, driver_number, points, coalesce(worth, 0) AS points_left,
           points + points_left AS max_points
    FROM corrected_standings LEFT JOIN remaining USING (series_id, season)
)
SELECT *, max_points >= max(points) OVER (PARTITION BY series_id, season) AS can_win,
       coalesce(points > max(max_points) OVER (
           PARTITION BY series_id, season ORDER BY driver_number
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
       ), true) AS has_clinched
FROM drivers
