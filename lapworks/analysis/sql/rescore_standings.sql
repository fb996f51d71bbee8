-- The drivers' championships under every points scheme.
-- uses: session_classification
WITH totals AS (
    SELECT scheme_name, series_id, season, driver_number,
           coalesce(sum(scheme.points), 0)::BIGINT AS scheme_points,
           sum(actual.points)::BIGINT AS actual_points
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT scheme_name) FROM points_schemes)) AS scheme_name
        FROM session_classification
    ) AS actual
    LEFT JOIN points_schemes AS scheme USING (scheme_name, session_type, place)
    GROUP BY ALL
)
SELECT scheme_name, series_id, season, driver_number, scheme_points,
       rank() OVER (field ORDER BY scheme_points DESC, driver_number) AS scheme_order,
       actual_points,
       rank() OVER (field ORDER BY actual_points DESC, driver_number) AS actual_order
FROM totals
WINDOW field AS (PARTITION BY scheme_name, series_id, season)
