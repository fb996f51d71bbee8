-- The address of every document on the website, and what it holds.
-- uses: round_report, driver_standings, team_standings
WITH entries AS (
    SELECT series_id, season, row_order, driver, team, points,
           printf('round=%02d/%sreport.json', round_number, if(session_type = 'S', 'sprint_', ''))
               AS name
    FROM round_report
    UNION ALL BY NAME
    SELECT *, 'standings.json' AS name FROM driver_standings
    UNION ALL BY NAME
    SELECT *, 'hero.json' AS name FROM driver_standings WHERE row_order = 1
    UNION ALL BY NAME
    SELECT *, 'team_standings.json' AS name FROM team_standings
    UNION ALL BY NAME
    SELECT DISTINCT series_id, season, 'team_standings.json' AS name FROM driver_standings
)
SELECT printf('series=%d/season=%d/%s', series_id, season, name) AS address, series_id, season,
       count(row_order) AS element_count, coalesce(sum(points), 0)::BIGINT AS points,
       first(driver ORDER BY row_order) AS first_driver,
       first(team ORDER BY row_order) AS first_team,
       if(name = 'hero.json', '2026-09-01T00:00:00Z', NULL) AS last_updated
FROM entries
GROUP BY series_id, season, name
