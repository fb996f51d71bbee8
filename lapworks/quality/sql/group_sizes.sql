-- Bronze laps per cleaned value of each categorical column.
-- uses: typed_laps
SELECT series_id, season, column_name, column_value, count(*) AS row_count
FROM (
    SELECT series_id, season,
           unnest(['tyre_compound', 'fresh_tyre', 'team', 'season', 'round_number', 'event_name',
                   'session_type']) AS column_name,
           unnest([tyre_compound, fresh_tyre::VARCHAR, team, season::VARCHAR,
                   round_number::VARCHAR, event_name, session_type]) AS column_value
    FROM typed_laps
    WHERE origin = 'bronze'
)
WHERE column_value IS NOT NULL
GROUP BY ALL
