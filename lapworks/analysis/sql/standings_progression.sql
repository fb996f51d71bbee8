-- The drivers' championships after every round.
-- uses: session_classification
WITH totals AS (
    SELECT series_id, season, held.round_number, driver_number,
           sum(if(scored.round_number = held.round_number, points, 0))::BIGINT AS round_points,
           sum(if(scored.round_number <= held.round_number, points, 0))::BIGINT AS total_points
    FROM (SELECT DISTINCT series_id, season, round_number FROM session_classification) AS held
    JOIN session_classification AS scored USING (series_id, season)
    GROUP BY ALL
)
SELECT *, rank() OVER by_points AS standing,
       first(total_points) OVER by_points - total_points AS gap_to_leader
FROM totals
WINDOW by_points AS (PARTITION BY series_id, season, round_number ORDER BY total_points DESC)
