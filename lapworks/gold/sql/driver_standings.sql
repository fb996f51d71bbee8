-- The drivers' championships by the classic rules.
-- uses: round_report
SELECT *, rank() OVER (PARTITION BY series_id, season ORDER BY points DESC, driver_number)
              AS row_order
FROM (
    SELECT series_id, season, driver_number,
           any_value(driver ORDER BY round_number, session_type, row_order) AS driver,
           any_value(team ORDER BY round_number, session_type, row_order) AS team,
           sum(points)::BIGINT AS points
    FROM round_report
    GROUP BY ALL
)
