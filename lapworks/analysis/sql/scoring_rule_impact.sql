-- Points and standings under the classic and the corrected rules.
-- uses: driver_standings, corrected_standings
SELECT series_id, season, driver_number,
       classic.points AS original_points, classic.row_order AS original_order,
       corrected.points AS corrected_points, corrected.row_order AS corrected_order,
       coalesce(corrected.points, 0) - coalesce(classic.points, 0) AS points_change
FROM driver_standings AS classic
FULL JOIN corrected_standings AS corrected USING (series_id, season, driver_number)
