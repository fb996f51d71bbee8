-- The lines of both standings exports.
-- uses: driver_standings, team_standings
SELECT 'drivers' AS export_name, series_id, season, row_order AS line_number,
       row_order - 1 AS csv_index, driver_number, nullif(driver, '') AS driver,
       nullif(team, '') AS team, points
FROM driver_standings
UNION ALL
SELECT 'teams', series_id, season, row_order, NULL, NULL, NULL, nullif(team, ''), points
FROM team_standings
