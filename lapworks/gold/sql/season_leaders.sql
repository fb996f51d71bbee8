-- What each championship's leader document says.
-- uses: driver_standings
SELECT series_id, season, 1 AS leader_position, driver, team, points,
       '2026-09-01T00:00:00Z' AS last_updated
FROM driver_standings
WHERE row_order = 1
