-- The teams' championships by the classic rules.
-- uses: driver_standings
SELECT series_id, season, team, sum(points)::BIGINT AS points,
       rank() OVER (PARTITION BY series_id, season ORDER BY sum(points) DESC, team) AS row_order
FROM driver_standings
WHERE team IS NOT NULL
GROUP BY series_id, season, team
