-- The teams' championships with points staying where they were scored.
-- uses: session_classification
SELECT series_id, season, team,
       coalesce(sum(points) FILTER (session_type = 'R'), 0)::BIGINT AS race_points,
       coalesce(sum(points) FILTER (session_type = 'S'), 0)::BIGINT AS sprint_points,
       sum(points)::BIGINT AS points,
       count(*) FILTER (session_type = 'R' AND place = 1) AS wins,
       count(DISTINCT driver_number) AS drivers,
       rank() OVER (PARTITION BY series_id, season ORDER BY sum(points) DESC, team) AS row_order
FROM session_classification
WHERE has_laps AND team IS NOT NULL
GROUP BY series_id, season, team
